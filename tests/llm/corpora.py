"""Small test corpora. All text, including the toxic words and malformed bytes, is synthetic."""

import random
import re

from pyspark.sql import functions as F

from headroom.sources.storage import create_local_table, materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, toxic int"
# Column names that operators add or use internally, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"id key row size shard slot count line site number document digest keep kept root first fingerprint".split(),
    *"score passages ids starts decoded host path rule verdict rate target copies copy weight toxic fold".split(),
    *"_key __key _KEY_HASH _salt _shares _range _order _numbers _source _plan _scan _result _match".split(),
    "a.b",
    "with space",
]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = "ka ri to me su na lo pe vi da".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def build_edge_case_rows():
    """Return (doc_id, text, source) rows covering nulls, blanks, a very long text, ties, duplicates and extreme IDs."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "b"),
        (4, "One", "b"),
        (5, "Two  WORDS\n", "é"),
        (
            6,
            "İstanbul ΣΊΣΥΦΟΣ 日本語\u00a0x 👩‍👩‍👧 e\u0301 \x00 it's 1,5 <|endoftext|>",
            "Z",
        ),
        (7, generate_text(7, 70_000), "a"),
        (8, generate_text(8, 60), "a"),
        (8, generate_text(8, 60), "a"),
        (9, generate_text(8, 60), None),
        (9, generate_text(9, 40), "b"),
        (None, generate_text(10, 30), "b"),
        (None, None, None),
        (-(2**63), generate_text(11, 20), ""),
        (2**63 - 1, generate_text(11, 20), ""),
    ]


def documents(spark, rows, num_partitions=3):
    """Create a materialized documents DataFrame from (doc_id, text, source) rows."""
    doc_rows = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text, source in rows
    ]
    return materialize(
        create_local_table(spark, doc_rows, DOCUMENTS_SCHEMA).repartition(
            num_partitions
        )
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def nulls_first(row):
    return [(value is not None, value) for value in row]


def generate_tokenizer_edge_cases(seed, count):
    """Generate short texts with many token boundary characters and their lookalikes."""
    rng = random.Random(seed)
    characters = (
        "aAbéÀàß×÷İЖΣ日😀1٣.,:!?&='-_|   \n\r\t\x1f\x85\xa0\u0301\u2003\u2028\u3000"
    )
    fragments = [*characters, "'s", "'ll", "the", "<|endoftext|>"]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(count)]


def generate_labelled_rows(count):
    """Generate rows from twelve sources and their labels. Every fifth text contains synthetic toxic words."""
    rng = random.Random(0)
    toxic_words = ["snarf", "blorgen", "blorgas", "blorgu"]
    rows, labels = [], []
    for doc_id in range(count):
        is_toxic = doc_id % 5 == 0
        parts = [
            generate_text(1_000 + doc_id, 40),
            *rng.sample(toxic_words, 3 * is_toxic),
            generate_text(5_000 + doc_id, 40),
        ]
        rows.append((doc_id, " ".join(parts), f"site{doc_id % 12:02}"))
        labels.append((doc_id, int(is_toxic)))
    return rows, labels
