"""Generate narratives that explain each outlet's potential and funding decision to sales managers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.config import CatchmentRules
from headroom.operators.skew import with_join_hint
from headroom.plans.catchment import DRIVER_GROUPS, GROUP_GRAVITY_COLS
from headroom.session import get_task_count
from headroom.sources.storage import materialize

logger = logging.getLogger(__name__)

# Called once per task to open a connection. The returned callable maps a prompt to text and must be thread-safe.
WriterFactory = Callable[[], Callable[[str], str]]

CONTEXT_COLS = [
    *(
        "outlet_id",
        "dynamic_tier",
        "avg_monthly_volume",
        "maximum_monthly_liters",
        "volume_lift",
        "growth_pct",
    ),
    *("trade_spend", "is_funded", "lift_per_1000", "top_drivers", "top_driver_scores"),
]
NARRATIVE_COLS = [
    "outlet_id",
    "market_class",
    "risk_class",
    "named_drivers",
    "narrative",
]

_BRIEFING_PROMPT = (
    "Write a short briefing on one retail outlet for a regional sales manager, in plain business language. Say why it "
    "has this potential, what in its surroundings helps or hinders, and why it is or is not funded. Use only the facts "
    "below; volumes are liters a month.\n"
)


def with_context(outlets: DataFrame, spatial: DataFrame) -> DataFrame:
    """Add growth, return on spend and the top three footfall drivers to mart rows with ``trade_spend``."""
    driver_structs = ", ".join(
        f"(coalesce(gravity_group_{group}, 0) AS score, {-index} AS precedence, '{group.title()} Traffic' AS name)"
        for index, group in enumerate(DRIVER_GROUPS)
    )
    gravity_scores = with_join_hint(spatial.select("outlet_id", *GROUP_GRAVITY_COLS))
    ranked = outlets.join(gravity_scores, "outlet_id", "left").withColumn(
        "strongest", F.expr(f"slice(sort_array(array({driver_structs}), false), 1, 3)")
    )
    return ranked.selectExpr(
        *outlets.columns,
        "100 * volume_lift / greatest(0.1D, avg_monthly_volume) AS growth_pct",
        "trade_spend > 0 AS is_funded",
        "try_divide(volume_lift, trade_spend / 1000) AS lift_per_1000",
        "strongest.name AS top_drivers",
        "strongest.score AS top_driver_scores",
    )


def with_narrative(context: DataFrame, rules: CatchmentRules) -> DataFrame:
    """Add market and risk classes, up to two footfall drivers with positive scores, and a templated narrative."""
    classified = context.selectExpr(
        "*",
        "CASE WHEN is_isolated_goldmine = 1 THEN 'goldmine' "
        f"WHEN competitive_saturation_index > {rules.crowded_saturation} THEN 'saturated' "
        "ELSE 'balanced' END AS market_class",
        "CASE WHEN NOT is_funded THEN 'Unfavorable Risk Profile' "
        "WHEN is_isolated_goldmine = 1 THEN 'Low Risk / High Reward' "
        "ELSE 'Moderate Risk / High Reward' END AS risk_class",
        "slice(top_drivers, 1, int(top_driver_scores[0] > 0) + int(top_driver_scores[1] > 0)) AS named_drivers",
    )
    risk_text = F.format_string("Assessment: %s.", "risk_class")
    return classified.withColumn(
        "narrative",
        F.concat_ws(
            " ",
            _describe_potential(),
            _describe_market(),
            _describe_footfall(),
            _describe_funding(),
            risk_text,
        ),
    )


def rewrite_narratives(
    narratives: DataFrame, writer_factory: WriterFactory | None, max_workers: int = 4
) -> DataFrame:
    """Return each outlet's ``prompt`` and ``narrative``, using an LLM-generated narrative where available.

    ``narrative_source`` is ``model``, or ``rules`` if no LLM is configured, the call fails or the response is empty.
    Responses are materialized so that later actions do not repeat the LLM calls.
    """
    context_json = F.to_json(
        F.struct(*CONTEXT_COLS, "cooler_count", "market_class", "risk_class")
    )
    drafts = narratives.select(
        "outlet_id",
        F.concat(F.lit(_BRIEFING_PROMPT), context_json).alias("prompt"),
        "narrative",
        F.lit("rules").alias("narrative_source"),
    )
    if writer_factory is None:
        return drafts

    def rewrite_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = writer_factory()
        with ThreadPoolExecutor(max_workers) as pool:
            for batch in batches:
                responses = pd.Series(
                    pool.map(lambda prompt: _call_llm(writer, prompt), batch["prompt"]),
                    index=batch.index,
                )
                yield batch.assign(
                    narrative=batch["narrative"].where(responses == "", responses),
                    narrative_source=batch["narrative_source"].where(
                        responses == "", "model"
                    ),
                )

    repartitioned = drafts.repartition(get_task_count(drafts.sparkSession), "outlet_id")
    return materialize(repartitioned.mapInPandas(rewrite_partition, drafts.schema))


def _call_llm(writer: Callable[[str], str], prompt: str) -> str:
    """Return the LLM response, or an empty string on error so that one failed call does not affect other outlets."""
    try:
        return writer(prompt).strip()
    except Exception as error:
        logger.warning("Keeping a rule-based narrative: %r", error)
        return ""


def _describe_potential() -> Column:
    return F.format_string(
        "Outlet %s (%s, coolers on site: %d) sells %.1f liters in an average month and could reach %.1f liters, "
        "a growth of %.1f%%.",
        *(
            "outlet_id",
            "dynamic_tier",
            "cooler_count",
            "avg_monthly_volume",
            "maximum_monthly_liters",
            "growth_pct",
        ),
    )


def _describe_market() -> Column:
    market = F.col("market_class")
    return (
        F.when(
            market == "goldmine",
            "It is an isolated goldmine: many people pass by, and no rival is within reach.",
        )
        .when(
            market == "saturated",
            "Its market is saturated, so growth must be won from rivals next door.",
        )
        .otherwise("Its market is balanced, with no heavy pressure from rivals.")
    )


def _describe_footfall() -> Column:
    drivers_text = F.format_string(
        "Footfall comes mainly from %s.", F.array_join("named_drivers", " and ")
    )
    return F.when(F.size("named_drivers") > 0, drivers_text).otherwise(
        "No nearby place brings it notable footfall."
    )


def _describe_funding() -> Column:
    funded_text = F.format_string(
        "A budget of %d goes to it, for a lift of %.1f liters a month, or %.1f liters per thousand spent.",
        *("trade_spend", "volume_lift", "lift_per_1000"),
    )
    return F.when(F.col("is_funded"), funded_text).otherwise(
        "In this plan no budget was allocated to it."
    )
