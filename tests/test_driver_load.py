"""Tests that outlet-level tables are joined on the executors, even when they are small enough on disk to broadcast."""

import pytest
from pyspark.sql import functions as F

from headroom.config import DemandRules
from headroom.plans import features, narratives, portfolio
from headroom.plans.catchment import GROUP_GRAVITY_COLS
from headroom.sources.storage import estimate_input_bytes, materialize
from tests.support import recorded_stages

NUM_OUTLETS = 100_000
NOISE_SQL_TEMPLATE = "pmod(xxhash64(id, '{}'), 1000000007) / 1000000007"


@pytest.fixture
def outlets(spark):
    """Return a factory for materialized outlet tables that fall below the auto-broadcast threshold."""

    def create_outlets_df(*columns, noise_cols=()):
        noise_exprs = (
            f"{NOISE_SQL_TEMPLATE.format(name)} AS {name}" for name in noise_cols
        )
        df = materialize(
            spark.range(NUM_OUTLETS).selectExpr(
                "concat('OUT_', id) AS outlet_id", *columns, *noise_exprs
            )
        )
        assert 2**20 < estimate_input_bytes(df) < 10 * 2**20
        return df

    return create_outlets_df


def materialize_and_measure_driver_bytes(df):
    """Return the materialized DataFrame and the number of bytes its tasks sent to the driver."""
    with recorded_stages(df.sparkSession) as stages:
        materialized_df = materialize(df)
    return materialized_df, sum(stage.resultSize() for stage in stages)


def test_narrative_context_does_not_broadcast_spatial_features(outlets):
    spatial = outlets(noise_cols=GROUP_GRAVITY_COLS)
    allocations = outlets(
        "0 AS trade_spend", noise_cols=["volume_lift", "avg_monthly_volume"]
    )
    context, driver_bytes = materialize_and_measure_driver_bytes(
        narratives.with_context(allocations, spatial)
    )
    assert context.filter("top_driver_scores[2] > 0").count() == NUM_OUTLETS
    assert driver_bytes < 500_000


def test_model_input_does_not_broadcast_profiles_or_spatial_features(outlets, awkward):
    def replicate_per_outlet(df, *noise_cols):
        """Replicate one row of a fixture table for every outlet, with pseudorandom values in ``noise_cols``."""
        template_df = F.broadcast(df.drop("outlet_id", *noise_cols).limit(1))
        return materialize(outlets(noise_cols=noise_cols).crossJoin(template_df))

    panel = replicate_per_outlet(awkward.panel, "total_volume", "volume_cv")
    profiles = replicate_per_outlet(
        awkward.profiles, "avg_monthly_volume", "cooler_count"
    )
    spatial = replicate_per_outlet(
        awkward.spatial_features, "total_driver_gravity", "competitive_saturation_index"
    )
    model_input, driver_bytes = materialize_and_measure_driver_bytes(
        features.model_input(panel, profiles, spatial, awkward.calendar, DemandRules())
    )
    assert (
        model_input.filter(
            "total_driver_gravity > 0 AND avg_monthly_volume > 0"
        ).count()
        == NUM_OUTLETS
    )
    assert driver_bytes < 500_000


def test_sku_penetration_does_not_broadcast_peers(spark, outlets):
    peers = outlets("'all' AS peer_group", noise_cols=["unread", "also_unread"])
    sales_exprs = (
        "'SKU_01' AS sku_id",
        "2025 AS yr",
        "int(id DIV 100000) AS mon",
        "2D AS volume_liters",
    )
    sales = materialize(
        spark.range(3 * NUM_OUTLETS).selectExpr(
            f"concat('OUT_', id % {NUM_OUTLETS}) AS outlet_id", *sales_exprs
        )
    )
    penetration, driver_bytes = materialize_and_measure_driver_bytes(
        portfolio.compute_sku_penetration(
            sales, peers, portfolio.product_ranges(sales), DemandRules()
        )
    )
    assert penetration.select("shops_selling", "median_monthly_volume").collect() == [
        (NUM_OUTLETS, 2)
    ]
    assert driver_bytes < 500_000
