"""Tests for configuration, scratch storage and performance-critical query plans."""

import re
from types import SimpleNamespace

import pytest

from headroom.config import Config
from headroom.jobs import dashboard
from headroom.session import run_concurrently
from headroom.sources import storage


def test_config_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        'raw_dir = "raw"\n[spend]\ndistributors = ["DIST_C_01"]\nnew_cooler = { minimum = 3 }\n'
    )
    spend = Config.from_toml(str(path)).spend
    assert (spend.distributors, spend.new_cooler.minimum, spend.new_cooler.cost) == (
        ("DIST_C_01",),
        3,
        90_000,
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        'raw_dir = "raw"\nspend.budgit = 1',
        'raw_dir = "raw"\nspend.promotion.cost = 0',
    ],
)
def test_invalid_config_is_rejected(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError):
        Config.from_toml(str(tmp_path / "settings.toml"))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, lambda: storage.materialize(outer_df))
        files = inner_df.inputFiles()
    assert outer_df.count() == 3 and not any(
        storage.exists(spark, file) for file in files
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage._get_checkpoint_dir(fake_spark)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_transactions_are_validated_and_netted_in_one_shuffle(sample, capsys):
    plan = get_query_plan(sample.checked_transactions, capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "uploaded_at" not in plan and "Window" not in plan


@pytest.mark.parametrize("job", [dashboard.catchment_hotspot_map])
def test_jobs_skip_unused_gravity_features(spark, awkward, capsys, job):
    plan = get_query_plan(job(spark, awkward), capsys)
    assert "MapInArrow" in plan and "gravity_" not in plan and "poi_count_" not in plan
