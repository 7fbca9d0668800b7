"""Learn a toxicity lexicon, scoring terms by log-odds under a mixture of two Dirichlet priors.

Most terms are neutral: they are distributed across toxic and clean texts much like words overall. A few occur almost
exclusively in toxic texts. A term's counts determine which prior fits it better, so the many rare words that appear in
a toxic text by chance are shrunk to zero, while a truly toxic term keeps its full weight.

A term is a word or a stem (a word prefix followed by ``*``). Stems generalize to unseen inflections.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.sources.storage import materialize

Lexicon = dict[str, float]

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
STEM_LENGTHS = (4, 5, 6, 7)

# Prior pseudo-counts: the total for the neutral prior, and (toxic, clean) counts for the toxic prior.
_NEUTRAL_WEIGHT = 50.0
_TOXIC_PRIOR = (10.0, 0.25)
_PRIOR_LOG_ODDS = math.log(2e-4)
# Include a term in the lexicon once its posterior odds of being toxic reach about 1 in 20.
_LISTED_LOG_ODDS = -3.0


def extract_terms(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if len(word) >= length),
    ]


def learn_lexicons(
    examples: DataFrame, num_folds: int, max_terms: int
) -> list[Lexicon]:
    """Learn one lexicon per held-out fold, then one on all folds, from rows of ``text``, ``toxic`` and ``fold``.

    Each word counts once per text. Only discriminative terms are collected; more than ``max_terms`` raises an error.
    """
    count_conditions = {
        f"{label}_{fold}": (F.col("toxic") == (label == "toxic"))
        & (F.col("fold") == fold)
        for label in ("toxic", "clean")
        for fold in range(num_folds)
    }
    distinct_words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    )
    occurrences = examples.select(
        "toxic", "fold", F.explode(distinct_words).alias("word")
    )
    word_counts = materialize(
        occurrences.groupBy("word").agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )

    def get_training_counts(label: str) -> list[Column]:
        fold_counts = [F.col(f"{label}_{fold}") for fold in range(num_folds)]
        return [
            reduce(add, fold_counts[:held_out] + fold_counts[held_out + 1 :])
            for held_out in range(num_folds + 1)
        ]

    toxic_counts = get_training_counts("toxic")
    clean_counts = get_training_counts("clean")
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_conditions
    ]
    base_rates = (
        word_counts.agg(*sum_exprs)
        .select(*((t + 1) / (t + c + 2) for t, c in zip(toxic_counts, clean_counts)))
        .first()
    )

    stems = (
        F.when(F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit("*")))
        for n in STEM_LENGTHS
    )
    term_counts = (
        word_counts.withColumn("term", F.explode(F.array("word", *stems)))
        .dropna()
        .groupBy("term")
        .agg(*sum_exprs)
    )
    training_counts = term_counts.select(
        "term",
        F.array(*toxic_counts).alias("toxic"),
        F.array(*clean_counts).alias("clean"),
    )
    max_llr = F.greatest(
        *(
            _log_likelihood_ratio(
                training_counts.toxic[i], training_counts.clean[i], base_rate
            )
            for i, base_rate in enumerate(base_rates)
        )
    )
    # This best-case likelihood ratio is almost always an upper bound on the Bayes factor of the two priors.
    candidates_df = training_counts.withColumn("lead", max_llr).filter(
        F.col("lead") >= _LISTED_LOG_ODDS - _PRIOR_LOG_ODDS
    )
    rows = candidates_df.take(max_terms + 1)
    if len(rows) > max_terms:
        raise ValueError(
            f"More than {max_terms} terms tell toxic from clean texts; raise max_terms to keep them all"
        )
    return [
        {
            row.term: score
            for row in rows
            if (score := _log_odds(row.toxic[i], row.clean[i], base_rate)) > 0
        }
        for i, base_rate in enumerate(base_rates)
    ]


def _log_likelihood_ratio(
    toxic_count: Column, clean_count: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against ``base_rate``; null unless its rate is higher."""
    total_count = toxic_count + clean_count
    clean_llr = F.when(
        clean_count > 0,
        clean_count * F.log(clean_count / total_count / (1 - base_rate)),
    ).otherwise(0.0)
    return F.when(
        toxic_count > total_count * base_rate,
        toxic_count * F.log(toxic_count / total_count / base_rate) + clean_llr,
    )


def _log_odds(toxic_count: int, clean_count: int, base_rate: float) -> float:
    """Return how much one occurrence of a term raises the log-odds of toxicity, or 0 below the inclusion threshold."""
    neutral_prior = (_NEUTRAL_WEIGHT * base_rate, _NEUTRAL_WEIGHT * (1 - base_rate))
    priors = (_TOXIC_PRIOR, neutral_prior)
    toxic_log_likelihood, neutral_log_likelihood = (
        _log_beta(a + toxic_count, b + clean_count) - _log_beta(a, b) for a, b in priors
    )
    posterior_log_odds = _PRIOR_LOG_ODDS + toxic_log_likelihood - neutral_log_likelihood
    if posterior_log_odds < _LISTED_LOG_ODDS:
        return 0.0
    posterior_means = [
        (a + toxic_count) / (a + b + toxic_count + clean_count) for a, b in priors
    ]
    toxic_rate = float(
        np.average(posterior_means, weights=[1, math.exp(-posterior_log_odds)])
    )
    return math.log(toxic_rate / (1 - toxic_rate)) - math.log(
        base_rate / (1 - base_rate)
    )


def _log_beta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
