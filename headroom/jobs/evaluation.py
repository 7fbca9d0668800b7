"""Evaluation jobs for the censoring rule, features and models, plus sanity checks on the results."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from headroom.jobs.potential import store_baseline, store_importances
from headroom.market import Market, Source, open_market
from headroom.operators.bootstrap import bootstrap_regression_bands
from headroom.operators.statistics import estimate_kernel_density
from headroom.plans import ceilings, diagnostics, evaluation, forecast
from headroom.session import run_concurrently
from headroom.sources.schemas import PANEL_KEY
from headroom.sources.storage import materialize

logger = logging.getLogger(__name__)


def cv_threshold_sensitivity(
    spark: SparkSession, source: Source, thresholds_pct: Sequence[int] = (15, 25, 35)
) -> DataFrame:
    """Count the months and outlets flagged as flatlined at each coefficient of variation (CV) threshold."""
    return diagnostics.measure_flatline_sensitivity(
        open_market(spark, source).panel, thresholds_pct
    )


def volume_cv_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Bin all months with sales by CV, in steps of 0.01 up to 1, to help choose the flatline threshold."""
    return diagnostics.compute_cv_histogram(open_market(spark, source).panel)


def censoring_bias_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare censored and uncensored months by share, variation and spatial features."""
    return diagnostics.measure_censoring_bias(open_market(spark, source).model_input)


def catchment_density_by_censoring(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate footfall driver count densities for censored and uncensored months; training should cover both."""
    catchment_df = materialize(
        open_market(spark, source).model_input.select(
            "is_censored", "poi_driver_catchment"
        )
    )
    return estimate_kernel_density(catchment_df, "is_censored", "poi_driver_catchment")


def feature_target_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each engineered feature's Pearson correlation and least-squares fit with monthly volume."""
    return diagnostics.compute_feature_correlations(
        open_market(spark, source).model_input
    )


def growth_gap_ranking(
    spark: SparkSession, source: Source, predictions_csv: str | None = None
) -> DataFrame:
    """Rank outlets by peak monthly volume and compute the gap to their potential (peer ceiling or forecast)."""
    market = open_market(spark, source).with_predictions(predictions_csv)
    return diagnostics.compute_growth_gaps(market.potentials, market.coordinates)


def network_growth_check(
    spark: SparkSession, source: Source, predictions_csv: str | None = None
) -> DataFrame:
    """Return one row comparing total potential (peer ceiling or forecast) with the network's mean and peak month."""
    market = open_market(spark, source).with_predictions(predictions_csv)
    return diagnostics.compute_network_growth(market.outlet_history, market.potentials)


def quantile_holdout_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Report each quantile model's pinball loss and coverage on the holdout month, with a constant baseline's loss."""
    return evaluation.holdout_scores(open_market(spark, source).forecaster)


def feature_gain_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the highest-quantile model's features by gain, grouped by category. Also write the result to CSV."""
    return store_importances(open_market(spark, source))


def permutation_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the increase in the highest-quantile model's holdout loss when each feature is permuted."""
    market = open_market(spark, source)
    return evaluation.permutation_importance(
        market.ceiling_forecaster, market.config.boosting.seed
    )


def prediction_attributions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact per-feature Shapley values for each outlet's highest-quantile prediction in the target month.

    Feature values are included to show whether high or low values increase a prediction.
    """
    market = open_market(spark, source)
    return evaluation.attributions(market.ceiling_forecaster, market.target_grid)


def alpha_sensitivity(
    spark: SparkSession, source: Source, levels: Sequence[float] = (0.75, 0.85, 0.9)
) -> DataFrame:
    """Compare total predicted volume and the share of months covered across quantile levels."""
    market = open_market(spark, source)
    return evaluation.quantile_sensitivity(
        market.model_input, levels, market.config.boosting
    )


def censored_month_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each censored month's potential volume with a 90th-percentile model trained on uncensored months."""
    market = open_market(spark, source)
    return evaluation.censored_uplift(
        market.model_input,
        market.config.demand.ceiling_quantile,
        market.config.boosting,
    )


def mean_model_diagnostics(spark: SparkSession, source: Source) -> DataFrame:
    """Return a mean model's predictions, MAE and R-squared on a random 20% holdout of the uncensored months."""
    market = open_market(spark, source)
    return evaluation.mean_model_fit(market.model_input, market.config.boosting)


def cluster_elbow_sweep(
    spark: SparkSession,
    source: Source,
    cluster_counts: Sequence[int] = (2, 4, 6, 8, 10, 12, 14),
) -> DataFrame:
    """Return the centroids and squared error of the best of five outlet clustering runs for each cluster count."""
    market = open_market(spark, source)
    params = replace(market.config.clustering, starts=5, tolerance=1e-8)
    return ceilings.run_elbow_sweep(market.model_input, cluster_counts, params)


def cluster_ceiling_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each baseline cluster's median, ceiling and unlocked demand, and store the underlying rows."""
    return ceilings.profile_clusters(store_baseline(open_market(spark, source)))


def outlet_pca_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Project each outlet's features onto the first two principal components and include its baseline cluster."""
    return ceilings.project_outlets(open_market(spark, source).baseline)


def boosting_learning_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Return each quantile model's holdout loss by round, showing where it stopped and if more trees would help."""
    return evaluation.learning_curves(open_market(spark, source).forecaster)


def catchment_trend_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Regress monthly volume separately on nearby footfall drivers and competitors, with 95% bootstrap bands."""
    market = open_market(spark, source)
    feature_cols = ["poi_driver_catchment", "poi_cannibal_risk"]
    input_df = materialize(
        market.model_input.select(*PANEL_KEY, "total_volume", *feature_cols)
    )
    bands_df = bootstrap_regression_bands(
        input_df,
        PANEL_KEY,
        "total_volume",
        feature_cols,
        seed=market.config.boosting.seed,
    )
    return bands_df.withColumnRenamed("fitted", "fitted_volume")


def potential_backtest(
    spark: SparkSession,
    source: Source,
    cut_off: date = date(2025, 10, 1),
    months: int = 3,
) -> DataFrame:
    """Forecast each outlet's potential as of a cut-off date and compare it with subsequent actual sales.

    Cleaning, tiering, imputation, censoring and training use only transactions uploaded before the cut-off. Loss and
    coverage per month and quantile are logged and written to ``audits/``. Current tables and forecasts are unchanged.
    """
    market = open_market(spark, source)
    history_df = market.raw("transactions_history").filter(
        f"uploaded_at < TIMESTAMP_NTZ '{cut_off}'"
    )
    as_of_market = Market(
        spark,
        market.config,
        raw_overrides={"transactions_history": history_df},
        spatial_features=market.spatial_features,
    )
    forecaster, panel_df = run_concurrently(
        spark, lambda: as_of_market.forecaster, lambda: market.panel
    )
    target_months = (
        divmod(12 * cut_off.year + cut_off.month - 1 + offset, 12)
        for offset in range(months)
    )
    feature_dfs = (
        forecast.build_target_month_features(
            forecaster.rows, as_of_market.calendar, year, month + 1
        )
        for year, month in target_months
    )
    potentials_df = forecaster.potentials(
        reduce(DataFrame.unionByName, feature_dfs), "yr", "mon"
    )
    comparison_df = materialize(evaluation.against_actuals(potentials_df, panel_df))
    scores_df = evaluation.backtest_scores(comparison_df, forecaster.levels)
    for row in sorted(
        market.lake.write(f"audits/backtest_{cut_off:%Y_%m_%d}", scores_df)
        .filter("outlets > 0")
        .collect()
    ):
        logger.info("%d-%02d, p%d: %d outlets, pinball loss %.2f, coverage %.3f", *row)
    return comparison_df
