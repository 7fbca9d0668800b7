"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

Every stage takes a session, the previous stage's output, and the input table directory. All stages but the last
preserve their input columns. Each stage's output is written to Parquet before the next stage reads it, so losing an
executor only requires recomputing part of one stage.

All stages treat null text as empty, never truncate text, and return empty output for empty input. Duplicate rows are
treated identically, except that near-dedup keeps only one. Extra columns pass through unchanged, regardless of their
names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm import mixing, queries
from headroom.llm.byte_bpe import ByteBpe
from headroom.llm.line_dedup import remove_boilerplate
from headroom.llm.simhash import drop_near_duplicates
from headroom.llm.text import null_to_empty, word_count
from headroom.llm.tokenizing import resolve_tokenizer_path
from headroom.sources.storage import new_scratch_path, scratch_scope, write_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``. Keep all if no label matches."""
    scored = queries.toxicity_model(docs, sf_dir).score(
        _select_with_row_struct(docs, "text")
    )
    return scored.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, recompute ``n_chars``, and drop documents that become empty.

    Widely copied articles are not treated as boilerplate; the next stage deduplicates them. Documents that were already
    blank are kept, as are duplicate rows.
    """
    rows = _select_with_row_struct(docs, "doc_id", "source", "text")
    # Temporarily clear the text in the row struct to avoid shuffling it twice.
    rows = rows.withColumn("row", F.col("row").withField("text", F.lit("")))
    cleaned = remove_boilerplate(rows, queries.BOILERPLATE_SITES, spare_copies=True)
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return (
        cleaned.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn("row", row)
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(
        docs, queries.SIMHASH_DISTANCE, queries.SIMHASH_SHINGLE_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count. Copies keep the original id."""
    rates = queries.compute_mix_rates(docs, word_count("text"))
    docs_with_counts = mixing.with_copy_counts(
        _select_with_row_struct(docs, "doc_id", "source"), rates
    )
    return mixing.explode_copies(docs_with_counts).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as byte-level BPE token ids and flag whether they decode back to the original text."""
    encoded = ByteBpe.from_ranks(
        resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    ).round_trip(docs)
    lossless = F.col("decoded") == null_to_empty("text")
    n_tokens = F.size("ids").cast("bigint")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        n_tokens.alias("n_tokens"),
        "ids",
        lossless.alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the tokenized corpus."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_scratch_path(spark)
        with scratch_scope(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), path)
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all columns, so columns an operator adds cannot overwrite them."""
    return docs.select(*columns, F.struct("*").alias("row"))
