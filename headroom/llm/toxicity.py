"""Detect toxic passages with maximum-scoring segment search and use them to score documents.

Each word scores its log-odds from the ``lexicon``, or a small penalty if it has none. A linear scan finds all
maximal-scoring segments, so a short toxic passage is not diluted by a long clean text around it. In clean text of n
words, the expected number of segments scoring at least S is ``rate * n * exp(-decay * S)``, following the extreme-value
distribution of Karlin and Altschul (1990). Segments that are significant under this null distribution are reported as
passages. Their ``surprise`` scores sum to a document's evidence (Karlin and Altschul, 1993), which logistic calibration
converts to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.batches import limit_arrow_batch_size, sanitize_utf8
from headroom.llm.frames import skew_aware_join, materialize_result, unique_column_name
from headroom.llm.lexicon import (
    STEM_LENGTHS,
    WORD_PATTERN,
    Lexicon,
    learn_lexicons,
    extract_terms,
)
from headroom.llm.segments import find_maximal_segments
from headroom.llm.text import shingle_hashes
from headroom.operators.ranking import sample_rows
from headroom.sources.storage import materialize, scratch_scope, short_lived_shuffles

_FOLDS = 5
_SKETCHED_SHINGLES, _COPY_LIKENESS = 128, 0.8
# Log-odds penalty for each word of a segment that is not in the lexicon.
_GAP_PENALTY = 0.02
# E-value threshold: a segment is a passage if its expected count in clean text of the same length is below this.
_MAX_EXPECTED = 0.1
# True log-odds decay at a rate of 1. A much heavier tail indicates label noise rather than chance.
_MIN_DECAY = 0.25
# Clean examples with a segment score or evidence above this are assumed mislabelled and have limited effect on the fits.
_MAX_NULL_SCORE = 20.0
# Prior mean and precision of the calibration curve's intercept and slope.
_CALIBRATION_PRIOR = np.array([-3.0, 1.0])
_PRIOR_PRECISION = np.diag([0.1, 2.0])

_SEGMENT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "log_odds": pa.float64()}
)
_SCAN_TYPE = pa.struct({"words": pa.int32(), "segments": pa.list_(_SEGMENT_TYPE)})
_SCAN_DDL = "words int, segments array<struct<start: int, end: int, log_odds: double>>"


@dataclass(frozen=True)
class NullDistribution:
    """Models how often high-scoring segments occur by chance in clean text."""

    rate: float
    decay: float

    def passages(self, scan: Column) -> Column:
        """Return the significant segments, each with its ``surprise``: the negative log of its expected count."""

        def with_surprise(segment: Column) -> Column:
            return segment.withField(
                "surprise",
                self.decay * segment["log_odds"] - F.log(self.rate * scan["words"]),
            )

        scored_segments = F.transform(scan["segments"], with_surprise)
        return F.filter(
            scored_segments,
            lambda segment: segment["surprise"] > -math.log(_MAX_EXPECTED),
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``passages`` and ``score``, the probability that the text is toxic, based solely on the full text.

        Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``surprise``. Texts without
        passages, including null and empty ones, get the minimum score. All rows are preserved, with no shuffle.
        Identical texts get identical scores, and empty input gives empty output. Existing columns with either output
        name are overwritten.
        """
        scan_column = unique_column_name(docs, "scan")
        scanned = docs.withColumn(
            scan_column,
            _scan(
                docs.sparkSession, [self.lexicon], sanitize_utf8(text_column), F.lit(0)
            ),
        )
        with_passages = scanned.withColumn(
            "passages", self.chance.passages(F.col(scan_column))
        ).drop(scan_column)
        return with_passages.withColumn(
            "score",
            1
            / (
                1
                + F.exp(-self.intercept - self.slope * _sum_evidence(F.col("passages")))
            ),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 100_000,
    max_terms: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model with all predictive terms from a deterministic sample of at most ``max_examples`` labelled ids.

    Labels other than 0 and 1, and labels for null or unknown ids, are ignored; an id with both labels counts as toxic.
    Exact duplicates and most near-duplicates count as one example. The null distribution and calibration curve are
    fitted on out-of-fold scores. With no toxic examples, every text gets the same low score. The lexicon is broadcast,
    so finding more than ``max_terms`` predictive terms raises an error.
    """
    spark = docs.sparkSession
    columns = (id_column, text_column, label_column)
    with scratch_scope(spark), short_lived_shuffles(spark):
        examples = materialize_result(
            spark,
            lambda: _sample_training_examples(docs, labels, max_examples, *columns),
        )
        *held_out_lexicons, lexicon = learn_lexicons(examples, _FOLDS, max_terms)
        scan = _scan(spark, held_out_lexicons, F.col("text"), F.col("fold"))
        scans = materialize(examples.select("toxic", scan.alias("scan")))
        null_dist = _fit_null_distribution(scans.filter("NOT toxic").select("scan.*"))
        evidence_bin = F.round(
            F.least(
                _sum_evidence(null_dist.passages(F.col("scan"))), F.lit(_MAX_NULL_SCORE)
            ),
            1,
        )
        histogram = (
            scans.groupBy(evidence_bin.alias("evidence"))
            .agg(F.count("*"), F.count_if("toxic"))
            .collect()
        )
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_calibration_curve(np.array(sorted(histogram), float).reshape(-1, 3)),
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    numeric_labels = labels.select(
        F.col(id_column).alias("id"),
        F.col(label_column).try_cast("double").alias("label"),
    )
    valid_labels = (
        numeric_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg((F.max("label") == 1).alias("toxic"))
    )
    sample = sample_rows(
        valid_labels.join(texts.select("id").distinct(), "id"),
        "id",
        max_examples,
        seed=0,
    )
    labelled = texts.join(F.broadcast(materialize(sample)), "id").select(
        "toxic", sanitize_utf8("text").alias("text")
    )
    sketch = F.slice(
        F.sort_array(F.array_distinct(shingle_hashes("text", 5))), 1, _SKETCHED_SHINGLES
    )
    dedup_columns = {
        "sketch": sketch,
        "text_hash": F.xxhash64("text"),
        "row": F.monotonically_increasing_id(),
    }
    sketched = materialize(labelled.withColumns(dedup_columns))
    # Assign folds by minimum hash so that similar texts usually share a fold, limiting leakage into held-out data.
    fold = F.pmod(F.hash(F.col("sketch")[0]), F.lit(_FOLDS))
    return sketched.join(_deduplicate_examples(sketched), "row", "left_semi").select(
        "text", "toxic", fold.alias("fold")
    )


def _deduplicate_examples(sketched: DataFrame) -> DataFrame:
    """Return the row ids to keep. Counting near-duplicates separately would make all their rare words look toxic.

    Texts are bucketed by label and minimum shingle hash, then compared with the first text in their bucket. Jaccard
    similarity is estimated as the fraction of the union's bottom-k hashes that appear in both sketches. The two texts
    are merged only if this estimate meets the threshold.
    """
    bucketed = sketched.selectExpr(
        "(text_hash, row) AS rank", "sketch", "xxhash64(toxic, sketch[0]) AS signature"
    )
    buckets = bucketed.groupBy("signature").agg(
        F.min("rank").alias("rank"), F.count("*").alias("texts")
    )
    representatives = bucketed.join(buckets.filter("texts > 1").select("rank"), "rank")
    representative_sketches = materialize(
        representatives.selectExpr("signature", "sketch AS first")
    )
    union_sketch = F.slice(
        F.sort_array(F.array_union("sketch", "first")), 1, _SKETCHED_SHINGLES
    )
    similarity = F.size(
        F.array_intersect(union_sketch, F.array_intersect("sketch", "first"))
    ) / F.size(union_sketch)
    cluster_key = F.xxhash64(
        F.when(similarity >= _COPY_LIKENESS, F.col("first")).otherwise(F.col("sketch"))
    )
    candidates = skew_aware_join(bucketed, representative_sketches, "signature", "rank")
    return (
        candidates.groupBy("signature", cluster_key)
        .agg(F.min("rank")["row"].alias("row"))
        .select("row")
    )


def _fit_null_distribution(clean_scans: DataFrame) -> NullDistribution:
    """Estimate the segment rate and score decay by maximum likelihood, smoothed with one pseudo-segment of score 1."""
    inliers = F.filter(
        "segments", lambda segment: segment["log_odds"] < _MAX_NULL_SCORE
    )
    score_sum = F.aggregate(
        inliers, F.lit(0.0), lambda total, segment: total + segment["log_odds"]
    )
    totals = clean_scans.agg(
        F.sum("words"), F.sum(F.size(inliers)), F.sum(score_sum.cast("decimal(20, 6)"))
    ).first()
    num_words, num_segments, log_odds = (float(total or 0) + 1 for total in totals)
    return NullDistribution(
        rate=num_segments / num_words, decay=max(num_segments / log_odds, _MIN_DECAY)
    )


def _fit_calibration_curve(histogram: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to (evidence, example count, toxic count) rows using the damped Newton method."""
    evidence, counts, toxic_counts = histogram.T
    features = np.column_stack([np.ones_like(evidence), evidence])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        delta = weights - _CALIBRATION_PRIOR
        return (
            counts @ np.logaddexp(0, logits)
            - toxic_counts @ logits
            + delta @ _PRIOR_PRECISION @ delta / 2
        )

    weights = _CALIBRATION_PRIOR
    while True:
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (
            counts * predicted - toxic_counts
        ) + _PRIOR_PRECISION @ (weights - _CALIBRATION_PRIOR)
        hessian = (
            features.T * (counts * predicted * (1 - predicted)) @ features
            + _PRIOR_PRECISION
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < 1e-9:
            return float(weights[0]), max(float(weights[1]), 0.0)
        weights = weights - step


def _sum_evidence(passages: Column) -> Column:
    return F.aggregate(
        passages, F.lit(0.0), lambda total, passage: total + passage["surprise"]
    )


def _scan(
    spark: SparkSession,
    lexicons: Sequence[Lexicon],
    text: Column,
    lexicon_index: Column,
) -> Column:
    """Return a struct column with the text's word count and maximal segments, using the lexicon at ``lexicon_index``."""
    lexicons_broadcast = spark.sparkContext.broadcast(
        [(terms, {term[: STEM_LENGTHS[0]] for term in terms}) for terms in lexicons]
    )

    def scan_batch(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        pattern = regex.compile(WORD_PATTERN)
        rows = zip(texts, lexicon_indices.to_pylist())
        return pa.array(
            [
                _scan_text(pattern, text.as_py(), *lexicons_broadcast.value[index])
                for text, index in rows
            ],
            _SCAN_TYPE,
        )

    limit_arrow_batch_size(spark)
    return F.arrow_udf(scan_batch, _SCAN_DDL).asNondeterministic()(text, lexicon_index)


def _scan_text(
    pattern: regex.Pattern, text: str, lexicon: Lexicon, prefixes: set[str]
) -> tuple[int, list]:
    words = pattern.findall(text.lower())
    prefix_length = STEM_LENGTHS[0]
    candidates = [i for i, word in enumerate(words) if word[:prefix_length] in prefixes]
    hits = {
        i: log_odds
        for i in candidates
        if (log_odds := max(lexicon.get(term, 0.0) for term in extract_terms(words[i])))
    }
    if not hits:
        return len(words), []
    scores = np.full(len(words), -_GAP_PENALTY)
    scores[list(hits)] = list(hits.values())
    spans = [match.span() for match in pattern.finditer(text)]
    return len(words), [
        (spans[start][0], spans[stop - 1][1], total)
        for start, stop, total in find_maximal_segments(scores)
    ]
