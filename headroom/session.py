"""Spark session setup and concurrency helpers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A run compiles far more than the default 100 cached classes, and each recompiled class repeats its JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the call site of every column expression costs more than planning the wide feature table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoids the delayed-ACK latency of a loopback TCP connection on every training iteration.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings and any overrides.

    Master, memory and ``spark.checkpoint.dir`` are left to the cluster configuration.
    """
    conf = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("headroom").config(map=conf).getOrCreate()


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for stages whose cost AQE cannot infer from data size, e.g. Python or stateful ones.

    Spark's default of 200 is meant for a cluster, so local mode uses one partition per core unless configured.
    """
    sc = spark.sparkContext
    default_partitions = "1" if sc.master.startswith("local") else "200"
    return max(
        sc.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", default_partitions)),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Any]
) -> Callable[[], Any]:
    """Return a getter for use in tasks that calls ``factory`` once per Python worker instead of once per task.

    The result is cached in the worker's copy of a broadcast variable, which Spark evicts when the worker moves on to
    other work.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently under the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
