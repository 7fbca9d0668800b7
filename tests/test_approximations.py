"""Tests that sketches and binned densities stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from headroom.jobs import data_audits
from headroom.plans.cleaning import QUARTILES, TIERS
from tests.support import run_sql_spec


def compute_exact_result(name, raw_dir):
    columns, rows = run_sql_spec(name, raw_dir)
    return pd.DataFrame(rows, columns=columns)


def test_approximate_tiers_are_within_rank_error(spark, sample):
    outlets = data_audits.approx_dynamic_tiers(spark, sample).toPandas()
    volumes = outlets.avg_monthly_volume
    cutoffs = outlets.loc[0, list(QUARTILES)].tolist()
    for cutoff, quantile in zip(cutoffs, QUARTILES.values()):
        assert (
            (volumes < cutoff).sum() - 1
            <= quantile * len(volumes)
            <= (volumes <= cutoff).sum() + 1
        )
    assert outlets.dynamic_tier.tolist() == [
        TIERS[index] for index in np.searchsorted(cutoffs, volumes)
    ]
