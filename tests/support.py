"""Helpers for building small tables and comparing results."""

import inspect
import math
import pkgutil
import uuid
from contextlib import contextmanager
from importlib import import_module
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headroom import jobs
from headroom.jobs import sql
from headroom.sources.schemas import RAW_TABLE_SCHEMAS

JOBS = {
    name: function
    for module in pkgutil.iter_modules(jobs.__path__, "headroom.jobs.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if function.__module__ == module.name
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}


def write_rows(path, table, rows):
    schema = to_arrow_schema(StructType.fromDDL(RAW_TABLE_SCHEMAS[table]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(directory, tables):
    for table, rows in tables.items():
        write_rows(Path(directory) / f"{table}.parquet", table, rows)
    return str(directory)


def run_sql_spec(name, raw_dir):
    """Run the named SQL spec in DuckDB against the tables in ``raw_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    for path in Path(raw_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    result = connection.execute(sql.statement(name))
    return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql_spec(result_df, name, raw_dir):
    columns, expected = run_sql_spec(name, raw_dir)
    assert result_df.columns == columns
    assert_same_rows(collect_rows(result_df), expected)


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    stages = []
    context.addJobTag(tag)
    try:
        yield stages
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    stages += map(context.statusStore().lastStageAttempt, stage_ids)


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, with a float tolerance for differences in summation order."""
    assert len(actual) == len(expected)
    for found, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert found == wanted or _is_close(found, wanted), f"{found} != {wanted}"


def assert_same_numbers(actual, expected):
    """Like ``assert_same_rows``, but cast ints to floats so that expected values can use either type."""

    def as_floats(rows):
        return [
            tuple(float(value) if type(value) is int else value for value in row)
            for row in rows
        ]

    assert_same_rows(as_floats(actual), as_floats(expected))


def assert_matches_exact_kde(curve, values):
    """Assert that a 200-point curve matches the exact Gaussian KDE of the values to within 0.1% of the peak density."""
    values, x = np.array(values, dtype=float), np.array([row.x for row in curve])
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernel_means = np.array(
        [np.exp(-(((point - values) / bandwidth) ** 2) / 2).mean() for point in x]
    )
    exact_density = kernel_means / bandwidth / np.sqrt(2 * np.pi)
    assert (curve[0].value_count, curve[0].bandwidth) == pytest.approx(
        (len(values), bandwidth)
    )
    assert x == pytest.approx(
        np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    )
    assert [row.density for row in curve] == pytest.approx(
        exact_density, abs=exact_density.max() / 1000
    )


def _sort_key(row):
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    ]


def _is_close(found, wanted):
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return found == wanted
