"""Queries that run each corpus operator on a full table with production settings and return a verifiable report.

Every query takes a session and a folder containing ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet.
The SQL constants are brute-force DuckDB reference implementations that the tests compare the queries against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm import mixing
from headroom.llm.alignment import TokenAligner
from headroom.llm.byte_bpe import ByteBpe
from headroom.llm.exact_dedup import mark_exact_duplicates
from headroom.llm.line_dedup import remove_boilerplate
from headroom.llm.ranges import long_array
from headroom.llm.sharding import assign_shards
from headroom.llm.simhash import near_duplicate_components
from headroom.llm.text import null_to_empty, word_count
from headroom.llm.token_files import read_token_files, write_token_files
from headroom.llm.tokenizing import resolve_tokenizer_path
from headroom.llm.toxicity import ToxicityModel, fit_toxicity
from headroom.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from headroom.llm.whitening import fit_whitener, identity_error
from headroom.llm.word_bpe import WordTableBpe
from headroom.sources.storage import materialize, new_scratch_path

SHARDS = 8
BOILERPLATE_SITES = 10
SIMHASH_DISTANCE, SIMHASH_SHINGLE_WORDS = 3, 3
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3
MIX_WEIGHTS = (3, 1, 2)
MIX_TOTAL_SHARE = 1.5
MIX_MAX_RATE = 2
WHITENED_COMPONENTS = 8
FIXED_POINT_SCALE = 1024
FIXED_POINT_OFFSET = 100_000
BPE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight contiguous, byte-balanced shards, keeping duplicates adjacent."""
    docs = read_table(spark, folder, "documents").withColumn(
        "text_crc32", F.crc32(null_to_empty("text"))
    )
    return assign_shards(docs, SHARDS, copies_together=True).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


BOILERPLATE_FREE_TEXTS_SQL = """
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), boilerplate AS (
    SELECT content FROM (SELECT DISTINCT content, source FROM trimmed WHERE content <> '')
    GROUP BY content HAVING count(*) >= 10
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (b.content IS NULL), '') AS text,
        count(b.content) AS removed
    FROM trimmed LEFT JOIN boilerplate b USING (content) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(removed, 0) AS n_removed_lines FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def boilerplate_free_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines found in ten or more sources and return each document's cleaned text and removed line count."""
    cleaned_df = remove_boilerplate(
        read_table(spark, folder, "documents"), BOILERPLATE_SITES
    )
    return cleaned_df.select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id retained from that group, and the text's SHA-256."""
    return mark_exact_duplicates(
        read_table(spark, folder, "documents"), with_sha256=True
    ).drop("fully_hashed")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    components_df = near_duplicate_components(
        read_table(spark, folder, "documents"), SIMHASH_DISTANCE, SIMHASH_SHINGLE_WORDS
    )
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files to shared storage, then read back each document's offset, token count and checksum."""
    path = new_scratch_path(spark)
    write_token_files(
        read_table(spark, folder, "documents"),
        path,
        resolve_tokenizer_path(WORD_VOCABULARY),
        END_OF_DOCUMENT,
    )
    tokens_df = read_token_files(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    verdicts_df = apply_url_rules(read_table(spark, folder, "pages"), URL_RULES)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded bytes."""
    round_trip_df = ByteBpe.from_ranks(
        resolve_tokenizer_path(BYTE_VOCABULARY)
    ).round_trip(read_table(spark, folder, "documents"))
    return round_trip_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(
            F.concat("head_bytes", F.col("decoded").cast("binary"), "tail_bytes"), 256
        ).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("last_offset"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set, whose labels must not be used for training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``folder``, excluding the holdout set."""
    return fit_toxicity(
        docs,
        read_table(docs.sparkSession, folder, "labels").filter(
            ~is_held_out(F.col("doc_id"))
        ),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, its prediction at a 0.3 threshold, and the supporting passages."""
    docs = read_table(spark, folder, "documents")
    scored_df = toxicity_model(docs, folder).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    held_out = is_held_out(F.col("doc_id"))
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def compute_mix_rates(docs: DataFrame, size: Column) -> DataFrame:
    """Compute per-source sampling rates targeting 150% of the corpus, with cyclic weights 3, 1, 2 and a 2x cap."""
    sources_df = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(docs, size), MIX_WEIGHTS
    )
    return mixing.compute_repetition_rates(sources_df, MIX_TOTAL_SHARE, MIX_MAX_RATE)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count, its source's total and target counts, and the words it adds to the mix."""
    docs = read_table(spark, folder, "documents")
    row_id = F.monotonically_increasing_id().alias("row")
    sized_df = materialize(
        docs.select(row_id, "doc_id", "source", word_count("text").alias("size"))
    )
    copy_counts_df = mixing.with_copy_counts(
        sized_df, compute_mix_rates(sized_df, F.col("size"))
    )
    sampled_sizes_df = (
        mixing.explode_copies(copy_counts_df)
        .groupBy("row")
        .agg(F.sum("size").alias("taken"))
    )
    report_df = copy_counts_df.join(sampled_sizes_df, "row", "left").fillna(
        {"taken": 0}
    )
    return report_df.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per embedding and leading component, with the whitened coordinate and validation metrics.

    Elements are first quantized to fixed-point values x so that ``deviation``, the sum of
    ``(n * x - sum of all x) ** 2``, is exact; it is null on bigint overflow. Vectors that the whitener rejects, or
    whose quantized values overflow a bigint, are dropped.
    """

    def to_fixed_point(element: Column) -> Column:
        scaled = element.cast("double") * FIXED_POINT_SCALE
        return F.when(
            F.abs(scaled) < 2.0**63,
            F.try_add(F.floor(scaled), F.lit(FIXED_POINT_OFFSET)),
        )

    embeddings_df = read_table(spark, folder, "embeddings")
    vectors_df = materialize(
        embeddings_df.select(
            "vec_id", F.transform("embedding", to_fixed_point).alias("x")
        )
    )
    whitener = fit_whitener(vectors_df, WHITENED_COMPONENTS, "x")
    valid_df = vectors_df.filter(whitener.accepts(F.col("x")))
    deviation_df = valid_df.withColumn(
        "deviation", _exact_deviation(valid_df, whitener.rows)
    )
    whitened_df = materialize(whitener.whiten(deviation_df, "x").drop("x"))
    return whitened_df.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(whitener.rows).cast("bigint").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(whitener.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(identity_error(whitened_df)).cast("double").alias("identity_error"),
    )


def _exact_deviation(vectors_df: DataFrame, num_rows: int) -> Column:
    """Compute ``deviation`` in exact integer arithmetic.

    Each dimension's sum is split into an integer mean and a remainder, so nothing overflows unless the result does.
    """
    sums = (
        vectors_df.select(F.posexplode("x"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(28)")))
        .collect()
    )
    means, remainders = (
        long_array([divmod(int(total), num_rows)[i] for _, total in sorted(sums)])
        for i in (0, 1)
    )

    def squared_deviation(x: Column, dim: Column) -> Column:
        diff = F.try_subtract(
            F.try_multiply(F.lit(num_rows), F.try_subtract(x, means[dim])),
            remainders[dim],
        )
        return F.try_multiply(diff, diff)

    return F.aggregate(
        F.transform("x", squared_deviation),
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, x),
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizations of each document and return token, group and link counts with corpus link frequencies."""
    aligner = TokenAligner(
        resolve_tokenizer_path(BPE_TOKENIZER), resolve_tokenizer_path(PIECE_MODEL)
    )
    aligned_df = aligner.align(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    links_df = materialize(
        aligned_df.withColumn("groups_sha256", digest).drop("text", "groups")
    )
    scored_df = aligner.rate(links_df, materialize(aligner.count_pairs(links_df)))
    return scored_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def word_table_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word-table BPE token count and digests of its token ids and decoded text."""
    bpe = WordTableBpe(resolve_tokenizer_path(BPE_TOKENIZER))
    encoded_df = bpe.encode(read_table(spark, folder, "documents"), packed=True)
    decoded_df = bpe.decode(
        encoded_df.select(
            "doc_id", "ids", F.sha2("packed_ids", 256).alias("ids_sha256")
        )
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return decoded_df.select(
        "doc_id", n_tokens, "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
