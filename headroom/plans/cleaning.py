"""Silver layer: data quality checks for each dataset and the columns derived during cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.config import QualityRules
from headroom.functions.scalars import finite_or_null, parse_date_prefix, strip
from headroom.operators.checks import (
    COPIES_COL,
    REASON_COL,
    ParentKeys,
    check_allowed_values,
    check_duplicates,
    check_foreign_key,
    check_format,
    check_nulls,
    check_range,
    check_retries,
    check_zero_volume,
    get_valid_rows,
    flag_duplicates,
)
from headroom.operators.quantiles import compute_quantiles
from headroom.operators.skew import (
    find_hot_keys,
    isin_null_safe,
    repartition_by_key,
    skew_safe_join,
)
from headroom.sources.schemas import SALES_KEY, SALES_LINE_COLS
from headroom.sources.storage import materialize

# Volume tiers, from the lowest quartile of outlets to the highest.
TIERS = ("Tier_4_Small", "Tier_3_Medium", "Tier_2_Large", "Tier_1_ExtraLarge")
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# Aggregations for netting rows that share a key.
NETTING_AGGS = (
    "sum(volume_liters) AS volume_liters",
    "sum(total_bill_value) AS total_bill_value",
    "bool_or(is_return) AS is_return",
)
_AMOUNT_COLS = ("volume_liters", "total_bill_value")


def select_sales_lines(transactions: DataFrame) -> DataFrame:
    """Select the seven sales line columns, replacing NaN and infinite amounts with null."""
    return transactions.select(
        *SALES_KEY, *(finite_or_null(name).alias(name) for name in _AMOUNT_COLS)
    )


def check_sales_lines(
    lines: DataFrame, outlet_keys: ParentKeys, rules: QualityRules
) -> DataFrame:
    """Apply row-level checks to sales lines. A negative volume is a return, not an error."""
    return (
        lines.transform(check_nulls, SALES_LINE_COLS)
        .transform(check_format, "outlet_id", rules.outlet_pattern)
        .transform(check_format, "distributor_id", rules.distributor_pattern)
        .transform(check_format, "sku_id", rules.sku_pattern)
        .transform(check_range, "volume_liters", *rules.volume_range)
        .transform(check_foreign_key, "outlet_id", outlet_keys)
        .transform(check_zero_volume, "volume_liters")
    )


def clean_transactions(
    transactions: DataFrame,
    outlet_keys: ParentKeys,
    outlet_line_counts: DataFrame,
    rules: QualityRules,
) -> DataFrame:
    """Validate and net the sales history. At most one copy of a line uploaded multiple times is valid.

    Regular outlets need a single shuffle, which also leaves their rows partitioned by outlet for downstream
    aggregations. Hot keys (the few outlets with a very large ``line_count``) skip the repartition and go through the
    same steps separately, so each aggregation combines them map-side and shuffles on its full grouping key.
    """

    def validate_and_net(df: DataFrame, parent_keys: ParentKeys) -> DataFrame:
        return net_sales(check_retries(check_sales_lines(df, parent_keys, rules)))

    lines = select_sales_lines(transactions)
    hot_keys = find_hot_keys(outlet_line_counts, "outlet_id", "line_count")
    is_hot_key = isin_null_safe("outlet_id", hot_keys)
    (line_count,) = (
        outlet_line_counts.filter(~is_hot_key)
        .selectExpr("coalesce(sum(line_count), 0)")
        .first()
    )
    regular_sales = validate_and_net(
        repartition_by_key(lines.filter(~is_hot_key), "outlet_id", line_count),
        outlet_keys,
    )
    return (
        regular_sales.unionByName(
            validate_and_net(lines.filter(is_hot_key), outlet_keys.among(hot_keys))
        )
        if hot_keys
        else regular_sales
    )


def get_valid_sales_lines(
    transactions: DataFrame, outlet_keys: ParentKeys, rules: QualityRules
) -> DataFrame:
    """Return the deduplicated sales lines that pass all checks, without netting."""
    distinct_lines = materialize(select_sales_lines(transactions).distinct())
    return materialize(
        get_valid_rows(
            check_sales_lines(
                distinct_lines, outlet_keys.spread_by(*SALES_LINE_COLS), rules
            )
        )
    )


def net_sales(checked_lines: DataFrame) -> DataFrame:
    """Sum valid lines by outlet, month, distributor and product, so that returns offset sales.

    Rejected lines are unchanged. ``copies`` still counts the source lines behind each row, and ``is_return`` is added.
    """
    rejected_group_keys = {
        f"_own_{name}": F.expr(f"IF({REASON_COL} = '', NULL, {name})")
        for name in _AMOUNT_COLS
    }
    return (
        checked_lines.withColumns(
            {
                **rejected_group_keys,
                "is_return": F.expr("coalesce(volume_liters < 0, false)"),
            }
        )
        .groupBy(*SALES_KEY, REASON_COL, *rejected_group_keys)
        .agg(*map(F.expr, NETTING_AGGS), F.sum(COPIES_COL).alias(COPIES_COL))
        .select(*SALES_LINE_COLS, REASON_COL, COPIES_COL, "is_return")
    )


def compute_outlet_activity(transactions: DataFrame) -> DataFrame:
    """Compute line count, SKU count, and total and mean monthly volume per raw outlet ID (including null) in one scan.

    All raw lines are included, so the metrics reflect what the sales rep entered rather than what passes validation.
    """
    subtotals = transactions.groupingSets(
        [["outlet_id", "sku_id"], ["outlet_id", "yr", "mon"]],
        "outlet_id",
        "sku_id",
        "yr",
        "mon",
    ).agg(
        F.expr("grouping(sku_id) = 0 AS is_product"),
        F.expr("count(*) AS lines"),
        F.coalesce(F.sum(finite_or_null("volume_liters")), F.lit(0.0)).alias("volume"),
    )
    return subtotals.groupBy("outlet_id").agg(
        F.expr("sum(lines) FILTER (WHERE is_product) AS line_count"),
        F.expr("count(sku_id) AS sku_count"),
        F.expr("sum(volume) FILTER (WHERE is_product) AS total_volume"),
        F.expr(
            "avg(volume) FILTER (WHERE yr IS NOT NULL AND mon IS NOT NULL) AS avg_monthly_volume"
        ),
    )


def find_lazy_reps(activity: DataFrame, rules: QualityRules) -> DataFrame:
    """Flag outlets with above-median volume that is all booked against very few SKUs."""
    totals = activity.filter("outlet_id IS NOT NULL").select(
        "outlet_id", "sku_count", "total_volume"
    )
    (median,) = compute_quantiles(totals, "total_volume", [0.5])
    return totals.withColumn("median_volume", F.lit(median).cast("double")).withColumn(
        "lazy_rep_flag",
        F.expr(
            f"sku_count <= {rules.lazy_rep_max_skus} AND total_volume > median_volume"
        ),
    )


def flag_lazy_reps(df: DataFrame, lazy_reps: DataFrame) -> DataFrame:
    """Add ``lazy_rep_flag`` to each row, joining only the small set of flagged outlets."""
    flagged = materialize(
        lazy_reps.filter("lazy_rep_flag").select("outlet_id", "lazy_rep_flag")
    )
    return df.join(flagged, "outlet_id", "left").fillna({"lazy_rep_flag": False})


def with_average_volume(outlet_master: DataFrame, activity: DataFrame) -> DataFrame:
    """Add ``avg_monthly_volume``, averaged over the months in which the outlet has raw lines (0 if it has none)."""
    return skew_safe_join(
        outlet_master, activity, ["outlet_id"], spread_by="row_id", how="left"
    ).selectExpr(
        *outlet_master.columns, "coalesce(avg_monthly_volume, 0) AS avg_monthly_volume"
    )


def with_exact_tier(outlets: DataFrame) -> DataFrame:
    """Add ``dynamic_tier`` based on the exact quartiles of average monthly volume across all rows."""
    return outlets.withColumn(
        "dynamic_tier",
        _assign_tier(
            compute_quantiles(outlets, "avg_monthly_volume", list(QUARTILES.values()))
        ),
    )


def with_approximate_tier(outlets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Add single-pass approximate quartiles (rank error at most ``1 / accuracy``) and the resulting tier."""
    approx_quartiles = outlets.agg(
        F.percentile_approx("avg_monthly_volume", list(QUARTILES.values()), accuracy)
    ).first()[0]
    thresholds = approx_quartiles or [None] * len(QUARTILES)
    quartile_cols = {
        name: F.lit(threshold).cast("double")
        for name, threshold in zip(QUARTILES, thresholds)
    }
    return outlets.withColumns(
        {**quartile_cols, "dynamic_tier": _assign_tier(thresholds)}
    )


def check_outlet_master(outlets: DataFrame, rules: QualityRules) -> DataFrame:
    """Trim whitespace and correct known misspellings, then validate the outlet master."""
    standardised = (
        outlets.withColumns(
            {name: strip(name) for name in ("outlet_size", "outlet_type")}
        )
        .replace({"nan": None, **dict(rules.size_corrections)}, subset=["outlet_size"])
        .replace(dict(rules.type_corrections), subset=["outlet_type"])
    )
    return (
        standardised.transform(check_nulls, ["outlet_id", "outlet_type"])
        .transform(check_format, "outlet_id", rules.outlet_pattern)
        .transform(check_allowed_values, "outlet_type", rules.outlet_types)
        .transform(check_allowed_values, "outlet_size", rules.outlet_sizes)
        .transform(check_nulls, ["outlet_size"])
        .transform(check_duplicates, ["outlet_id"])
    )


def check_coordinates(coordinates: DataFrame, rules: QualityRules) -> DataFrame:
    """Validate coordinates against the market's bounding box. Swapped axes are rejected, not corrected."""
    return (
        with_finite_position(coordinates)
        .transform(check_nulls, ["outlet_id", "latitude", "longitude"])
        .transform(check_format, "outlet_id", rules.outlet_pattern)
        .transform(check_duplicates, ["outlet_id"])
        .transform(check_range, "latitude", rules.market.south, rules.market.north)
        .transform(check_range, "longitude", rules.market.west, rules.market.east)
    )


def flag_colocated(checked_coordinates: DataFrame) -> DataFrame:
    """Add ``is_colocated``: whether any other row, valid or rejected, has identical coordinates."""
    *data_cols, reason_col = checked_coordinates.columns
    flagged = flag_duplicates(
        checked_coordinates, ["latitude", "longitude"], "is_colocated", keep="none"
    )
    return flagged.select(*data_cols, "is_colocated", reason_col)


def check_seasonality(seasonality: DataFrame, rules: QualityRules) -> DataFrame:
    return (
        seasonality.transform(
            check_nulls, ["distributor_id", "yr", "mon", "seasonality_index"]
        )
        .transform(check_format, "distributor_id", rules.distributor_pattern)
        .transform(check_duplicates, ["distributor_id", "yr", "mon"])
        .transform(check_range, "yr", *rules.season_years)
        .transform(check_range, "mon", 1, 12)
        .transform(check_allowed_values, "seasonality_index", rules.seasons)
    )


def check_holidays(holidays: DataFrame) -> DataFrame:
    """Validate holidays, accepting one row per date and name because the source lists a holiday once per type."""
    return (
        holidays.select(
            "row_id",
            parse_date_prefix("holiday_date").alias("dt"),
            "holiday_name",
            "holiday_type",
        )
        .transform(check_nulls, ["dt", "holiday_name", "holiday_type"])
        .transform(check_duplicates, ["dt", "holiday_name"])
    )


def check_place_values(places: DataFrame) -> DataFrame:
    """Apply row-level checks to POIs. The name is optional."""
    return check_nulls(
        with_finite_position(places),
        ["osm_id", "poi_category", "longitude", "latitude"],
    )


def check_places(places: DataFrame) -> DataFrame:
    return check_duplicates(check_place_values(places), ["osm_id"])


def with_finite_position(points: DataFrame) -> DataFrame:
    return points.withColumns(
        {axis: finite_or_null(axis) for axis in ("latitude", "longitude")}
    )


def _assign_tier(thresholds: Sequence[float | None]) -> Column:
    tier_index = sum(
        (F.col("avg_monthly_volume") > F.lit(threshold)).cast("int")
        for threshold in thresholds
    )
    return F.lit(list(TIERS))[tier_index]
