"""Weighted k-means that fits all restarts and cluster counts in the same passes over the data.

Spark ML fits one model per scan, so ten restarts would read the data ten times. Random sampling is based on a hash of
each point's tag, which makes the result independent of partitioning and task retries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.config import ClusteringParams
from headroom.ml.blocks import Block, Blocks, to_numpy

logger = logging.getLogger(__name__)

# Batch size at which points stay in the CPU cache while being compared with every centre of every run.
_SLICE_ROWS = 2048

# For each seed candidate: the resulting squared error and, per salt, the minimum sampling key and its point.
_Trials = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Clustering:
    """Cluster centres (one per row) and the sum of squared distances from each point to its nearest centre."""

    centres: np.ndarray
    squared_error: float
    has_converged: bool = True

    def nearest(self, point_col: str) -> Column:
        """Return the index of the nearest centre for each coordinate array in ``point_col``."""

        @F.arrow_udf("int")
        def assign_cluster(points: pa.Array) -> pa.Array:
            matrix = to_numpy(points)
            return pa.array(
                np.argmin(
                    [
                        _min_squared_distances(matrix, [centre])
                        for centre in self.centres
                    ],
                    axis=0,
                ),
                pa.int32(),
            )

        return assign_cluster(point_col)


def fit_kmeans(
    points_df: DataFrame, cluster_counts: Sequence[int], params: ClusteringParams
) -> list[Clustering]:
    """Return the best of ``params.starts`` runs of Lloyd's algorithm for each cluster count.

    ``points_df`` must have the columns ``point`` (an array), ``weight`` and ``tag`` (a stable 64-bit hash of the
    point's key). A result has fewer centres than requested only if there are too few distinct points. Results that do
    not converge within ``params.max_iterations`` have ``has_converged=False``, and a warning is logged.
    """
    with Blocks(
        points_df.selectExpr("point", "double(weight) AS weight", "tag")
    ) as blocks:
        if not blocks.rows:
            return [Clustering(np.empty((0, 0)), 0.0) for _ in cluster_counts]
        seeds_by_restart = _init_kmeans_plus_plus(blocks, max(cluster_counts), params)
        runs = _run_lloyd(
            blocks,
            [np.array(seeds[:k]) for k in cluster_counts for seeds in seeds_by_restart],
            params,
        )
    runs_by_k = (
        runs[offset : offset + params.starts]
        for offset in range(0, len(runs), params.starts)
    )
    best_runs = [
        min(restarts, key=lambda run: np.float32(run.squared_error))
        for restarts in runs_by_k
    ]
    for k, best_run in zip(cluster_counts, best_runs):
        if not best_run.has_converged:
            logger.warning(
                "k-means with %d clusters has not converged in %d passes",
                k,
                params.max_iterations,
            )
    return best_runs


def _init_kmeans_plus_plus(
    blocks: Blocks, k: int, params: ClusteringParams
) -> list[list[np.ndarray]]:
    """Choose initial centres (seeds) for each restart using greedy k-means++.

    Each restart samples a few candidates far from its current seeds and adds the one with the lowest error. The pass
    that evaluates candidates also samples the next candidates for each of them, so each centre costs one pass.
    """
    rng = np.random.default_rng(params.seed)
    seeds_by_restart: list[list[np.ndarray]] = [[] for _ in range(params.starts)]
    # Candidate additions to each restart's seeds. Each holds one point, or is empty when no point is available.
    candidates: list[list[list[np.ndarray]]] = [[[]] for _ in seeds_by_restart]
    for step in range(k + 1):
        num_trials = 2 + int(math.log(k)) if 0 < step < k else 1
        salts = rng.integers(2**63, size=(params.starts, num_trials), dtype=np.uint64)
        trial_results = blocks.reduce(
            lambda block: [
                _evaluate_seed_candidates(block, *args)
                for args in zip(seeds_by_restart, candidates, salts)
            ],
            lambda left, right: list(map(_merge_trials, left, right)),
        )
        for restart, (errors, samples) in enumerate(trial_results):
            best_idx = errors.astype(np.float32).argmin()
            seeds_by_restart[restart] += candidates[restart][best_idx]
            candidates[restart] = [
                [sample[1:]] for sample in samples[best_idx] if np.isfinite(sample[0])
            ] or [[]]
    return seeds_by_restart


def _evaluate_seed_candidates(
    block: Block,
    seeds: list[np.ndarray],
    candidates: list[list[np.ndarray]],
    salts: np.ndarray,
) -> _Trials:
    """Compute each candidate's squared error and sample one next point per salt using exponential sampling keys.

    Taking the minimum key across all blocks selects a point with probability proportional to its weight times its
    squared distance to the nearest seed, including the candidate.
    """
    points, weights = block["point"], block["weight"]
    sq_dists = _min_squared_distances(points, seeds)
    exp_draws = -np.log(_hash_to_uniform(block["tag"].view(np.uint64) ^ salts[:, None]))
    errors, samples = [], []
    for candidate in candidates:
        rates = (
            weights * np.minimum(sq_dists, _min_squared_distances(points, candidate))
            if seeds or candidate
            else weights
        )
        with np.errstate(divide="ignore"):
            sampling_keys = exp_draws / rates
        errors.append(rates.sum())
        samples.append(
            np.column_stack(
                [sampling_keys.min(axis=1), points[sampling_keys.argmin(axis=1)]]
            )
        )
    return np.array(errors), np.array(samples)


def _merge_trials(left: _Trials, right: _Trials) -> _Trials:
    return left[0] + right[0], np.where(
        left[1][..., :1] <= right[1][..., :1], left[1], right[1]
    )


def _min_squared_distances(
    points: np.ndarray, centres: Sequence[np.ndarray]
) -> np.ndarray:
    min_sq_dists = np.full(len(points), np.inf)
    for centre in centres:
        offsets = points - centre
        min_sq_dists = np.minimum(min_sq_dists, np.einsum("ij,ij->i", offsets, offsets))
    return min_sq_dists


def _hash_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uniform values in the open interval (0, 1) using the SplitMix64 finaliser."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((bits >> 12) + 0.5) / 2**52


def _run_lloyd(
    blocks: Blocks, initial_centres: list[np.ndarray], params: ClusteringParams
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of initial centres until convergence or ``params.max_iterations``."""
    active_runs = dict(enumerate(initial_centres))
    results: dict[int, Clustering] = {}
    for _ in range(params.max_iterations):
        current_runs, active_runs = active_runs, {}
        totals = blocks.sum(
            lambda block: _cluster_totals(block, list(current_runs.values()))
        )
        for (run_id, centres), run_totals in zip(current_runs.items(), totals):
            weights = run_totals[:, :1]
            sq_norms = run_totals[:, 1]
            sums = run_totals[:, 2:]
            error = (
                sq_norms.sum()
                - 2 * (sums * centres).sum()
                + (weights * centres**2).sum()
            )
            means = np.divide(sums, weights, out=centres.copy(), where=weights > 0)
            if ((means - centres) ** 2).sum() > params.tolerance:
                active_runs[run_id] = means
            results[run_id] = Clustering(
                centres, max(float(error), 0.0), has_converged=run_id not in active_runs
            )
        if not active_runs:
            break
    return list(results.values())


def _cluster_totals(block: Block, centres_by_run: list[np.ndarray]) -> list[np.ndarray]:
    """Return the total weight, weighted sum of squared norms and weighted sum of points for each run and cluster."""
    centres = np.vstack(centres_by_run)
    run_offsets = np.cumsum([len(run) for run in centres_by_run[:-1]], dtype=int)
    sq_norms = (centres**2).sum(axis=1, keepdims=True)
    totals = np.zeros((len(centres), centres.shape[1] + 2))
    for start in range(0, len(block["point"]), _SLICE_ROWS):
        points, weights = (
            block[name][start : start + _SLICE_ROWS] for name in ("point", "weight")
        )
        # Omit the first term of the squared distance |p|^2 - 2 * dot(p, c) + |c|^2, as it is the same for all centres.
        assignments = -2 * centres @ points.T
        assignments += sq_norms
        for run_assignments in np.split(assignments, run_offsets):
            run_assignments[:] = _nearest_centre_mask(run_assignments)
        moments = np.column_stack(
            [np.ones(len(points)), np.einsum("ij,ij->i", points, points), points]
        )
        totals += assignments @ (weights[:, None] * moments)
    return np.split(totals, run_offsets)


def _nearest_centre_mask(distances: np.ndarray) -> np.ndarray:
    """Return a (centres, points) mask of each point's nearest centre, breaking ties by lowest index."""
    is_nearest = distances == distances.min(axis=0)
    if np.count_nonzero(is_nearest) == distances.shape[1]:
        return is_nearest
    return np.arange(len(distances))[:, None] == distances.argmin(axis=0)
