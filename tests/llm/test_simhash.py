import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from headroom.llm import components
from headroom.llm.components import EDGE_SCHEMA, find_connected_components
from headroom.llm.gray_index import GrayTree, _with_gray_rank, find_near_duplicate_edges
from headroom.llm.queries import simhash_components
from headroom.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_components,
    simhash,
)
from headroom.sources.storage import create_local_table
from tests.llm.corpora import split_words


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, radius):
    """Label each fingerprint with the lowest index in its connected component, comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(values)).min(axis=1),
            labels,
        )
    return labels


def generate_fingerprint_chains(seed, count):
    """Generate fingerprint chains with steps just within or just beyond a Hamming distance of three."""
    rng = random.Random(seed)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    while len(fingerprints) < count:
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 40)):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 3, 4]))
            )
            fingerprints.add(value)
    return np.array(sorted(fingerprints), np.uint64)


def test_corpus_components_match_brute_force(spark, sample_dir, sample_texts):
    ids = list(sample_texts)
    fingerprints = [reference_simhash(text) for text in sample_texts.values()]
    expected = [
        (i, f"{value:016x}", ids[root])
        for i, value, root in zip(
            ids, fingerprints, reference_connected_components(fingerprints, 3)
        )
    ]
    assert (
        sorted(row[:3] for row in simhash_components(spark, str(sample_dir)).collect())
        == expected
    )


def test_gray_rank_orders_neighbours_one_bit_apart(spark):
    df = spark.range(256).selectExpr("shiftleft(id, 56) AS fingerprint")
    ordered = np.array(
        [row.fingerprint for row in _with_gray_rank(df).orderBy("rank").collect()]
    ).view(np.uint64)
    assert ordered[0] == 0 and set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize(("count", "radius"), [(1, 3), (5, 0), (1_001, 3), (700, 30)])
def test_gray_tree_finds_exactly_the_pairs_within_radius(count, radius):
    queries = generate_fingerprint_chains(1, 1_500)
    leaves = queries[:count]
    actual = [
        pair
        for batch in GrayTree(leaves).search(queries, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == list(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ leaves) <= radius))
    )


def test_preserves_connectivity_across_small_pages(spark):
    values = np.sort(generate_fingerprint_chains(2, 3_000).view(np.int64))
    fingerprints_df = create_local_table(
        spark, [(value,) for value in values.tolist() * 2], "fingerprint bigint"
    )
    components_df = find_connected_components(
        find_near_duplicate_edges(fingerprints_df, 3, max_page_size=40)
    )
    roots = values[reference_connected_components(values.view(np.uint64), 3)]
    assert sorted(components_df.collect()) == [
        (value, root) for value, root in zip(values, roots) if value != root
    ]


def test_resolves_long_chains_and_hubs_across_partitions(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 20)
    chain = random.Random(3).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((5_000, leaf) for leaf in range(1_000, 1_400))]
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 20,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        actual = find_connected_components(
            create_local_table(
                spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
            )
        ).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sorted(actual) == [(n, 0) for n in range(1, 300)] + [
        (n, 1_000) for n in [*range(1_001, 1_400), 5_000]
    ]


def test_edge_case_fingerprints_match_reference(odd_docs):
    for text, fingerprint in odd_docs.select("text", simhash("text")).collect():
        assert fingerprint % 2**64 == reference_simhash(text)


def test_deduplicates_edge_case_rows_to_one_per_component(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 7, 8, 9, None, -(2**63)]
    )


def test_handles_empty_input(no_docs):
    assert near_duplicate_components(no_docs).collect() == []
