"""Gradient-boosted trees with quantile loss, which Spark ML's GBT implementation does not support.

Splits and leaf values use all training rows and all features, with no subsampling. For each block, tasks sketch the
features to find bin edges, aggregate histograms to find splits, and sketch the residuals to find leaf values. One pass
per tree level would require thousands of Spark jobs, so tree construction is pipelined: each pass starts one tree, adds
a level to the few in progress, and finalises the oldest. A tree's structure is based on the residuals from the pass
that started it. Its leaf values are fitted last, to the residuals after all earlier trees, so each tree is one boosting
round.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.config import BoostingParams
from headroom.ml import bundles, sketches
from headroom.ml.binning import Binning, Features, coded, build_feature_sketch
from headroom.ml.blocks import Block, Blocks, to_numpy
from headroom.ml.expressions import predict_ensembles
from headroom.ml.losses import Loss
from headroom.ml.trees import TreeBuilder, Tree, grow_trees, apply_splits
from headroom.session import cache_per_worker

_SKETCH_POINTS_PER_BIN = 4
# Blocks store each row's residual and its node in every in-progress tree. Updates are batched because re-caching the
# blocks costs more than replaying a pass or two.
_PASSES_PER_UPDATE = 4

# A model's request for one pass. Uses plain values to avoid pickling custom classes on every pass:
# - the node values of the tree that just finished, if any
# - for each in-progress tree, oldest first: its first new split's index, the new splits, and nodes needing histograms
# - the oldest tree's leaves, if it is fully grown
WorkerRequest = tuple[
    np.ndarray | None, list[tuple[int, list, list[int]]], list[int] | None
]
# The validation loss, the histograms of all requested nodes, and the summary of the requested leaves. After the
# responses from all blocks are merged, the summary is replaced by the leaf steps.
WorkerResponse = tuple[float, np.ndarray, np.ndarray | None]


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model. ``validation_losses`` has one entry per round, including rounds after the best one."""

    features: Features
    binning: Binning
    base: float
    trees: Sequence[Tree]
    validation_losses: Sequence[float] = ()

    def prediction(self, vector: Column | None = None) -> Column:
        """Return a prediction column, computed in a NumPy UDF from ``vector`` or else the model's feature columns."""

        @F.arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            bins = self.binning.apply(to_numpy(vectors))
            return pa.array(
                sum(
                    (tree.predict(bins) for tree in self.trees),
                    np.full(len(vectors), self.base),
                )
            )

        return predict(self.features.vector() if vector is None else vector)

    def gains(self) -> dict[str, float]:
        """Return the total split gain for each feature."""
        totals = dict.fromkeys(self.features.names, 0.0)
        for tree in self.trees:
            for (_, feature, _), gain in zip(tree.splits, tree.gains):
                totals[self.features.names[feature]] += gain
        return totals

    def to_json(self) -> str:
        nested = {
            "features": asdict(self.features),
            "binning": asdict(self.binning),
            "trees": [*map(vars, self.trees)],
        }
        return json.dumps(
            vars(self) | nested, default=np.ndarray.tolist, separators=(",", ":")
        )

    @classmethod
    def from_json(cls, text: str) -> BoostedTrees:
        payload = json.loads(text)
        trees = [
            Tree(
                [tuple(split) for split in tree["splits"]],
                tree["gains"],
                tree["rows"],
                np.array(tree["values"]),
            )
            for tree in payload["trees"]
        ]
        features = Features(**payload["features"])
        binning = Binning(**payload["binning"])
        return cls(
            features, binning, payload["base"], trees, payload["validation_losses"]
        )


def predictions(
    df: DataFrame, key_cols: Sequence[str], models: Mapping[str, BoostedTrees]
) -> DataFrame:
    """Return ``key_cols`` and one column per model, matching its ``prediction`` without using a Python worker.

    ``key_cols`` must uniquely identify each row, and the models must have been fitted together.
    """
    ensembles = {
        name: [Tree(rows=[0], values=np.array([model.base])), *model.trees]
        for name, model in models.items()
    }
    first_model = next(iter(models.values()))
    return predict_ensembles(
        df, key_cols, first_model.features.vector(), first_model.binning, ensembles
    )


def fit_boosted_trees(
    train_df: DataFrame,
    feature_names: Sequence[str],
    target_col: str,
    losses: Sequence[Loss],
    params: BoostingParams,
    validation_df: DataFrame | None = None,
    subject: str | None = None,
) -> list[BoostedTrees]:
    """Fit one model per loss, or none if ``train_df`` is empty. Features may be null; the target may not.

    ``validation_df`` is only used for early stopping: a model stops ``params.patience`` rounds after its best
    validation loss and keeps the trees up to the best round. All models share the same passes over the data. For panel
    data, set ``subject`` to the subject ID column to co-locate each subject's rows and process shared features cheaply.
    """
    if train_df.isEmpty():
        return []
    features = Features.learn(train_df, feature_names)
    columns = [
        features.vector().alias("features"),
        F.col(target_col).cast("double").alias("target"),
        (
            F.xxhash64(subject)
            if subject
            else F.xxhash64(features.vector(), target_col)
        ).alias("subject"),
    ]
    input_df = train_df.select(*columns, F.lit(False).alias("is_held_out"))
    has_validation = validation_df is not None and not validation_df.isEmpty()
    if has_validation:
        input_df = input_df.union(validation_df.select(*columns, F.lit(True)))
    with Blocks(
        input_df,
        order=["subject", "target"],
        width=len(feature_names) + 10,
        shrink=_encode_block,
    ) as blocks:
        binning = _fit_binning(blocks, features, params.max_bins)
        base_scores = _fit_base_predictions(blocks, losses)
        blocks.update(lambda block: _bin_block(block, binning, base_scores))
        get_worker = cache_per_worker(
            train_df.sparkSession, partial(_BlockWorker, losses, binning.starts)
        )
        models = [_ModelState(params, binning, has_validation) for _ in losses]
        pending_passes = []
        while requests := {
            model_id: model.request()
            for model_id, model in enumerate(models)
            if not model.is_done
        }:
            pending_passes.append(requests)
            if len(pending_passes) == _PASSES_PER_UPDATE:
                blocks.update(
                    lambda block, passes=pending_passes: get_worker().advanced(
                        block, passes
                    )
                )
                pending_passes = []
            responses = blocks.conclude(
                lambda block: get_worker().answers(block, pending_passes, requests),
                lambda *pair: get_worker().merged(*pair),
                lambda merged: get_worker().concluded(merged),
                list(requests),
            )
            for model_id, response in responses.items():
                models[model_id].learn(*response)
    return [
        BoostedTrees(
            features,
            binning,
            base,
            model.trees[: model.best_size],
            model.validation_losses,
        )
        for base, model in zip(base_scores, models)
    ]


class _ModelState:
    """Training state of one model: finished trees, and in-progress trees with their split counts applied to blocks."""

    def __init__(self, params: BoostingParams, binning: Binning, has_validation: bool):
        self.params = params
        self.binning = binning
        self.validates = has_validation
        self.trees: list[Tree] = []
        self.validation_losses: list[float] = []
        self.best_size = 0
        self._saplings: dict[TreeBuilder, int] = {}
        self._just_finished: np.ndarray | None = None

    @property
    def is_done(self) -> bool:
        num_rounds = len(self.validation_losses if self.validates else self.trees)
        return num_rounds >= min(
            self.params.max_trees, self.best_size + self.params.patience
        )

    def request(self) -> WorkerRequest:
        if len(self._saplings) < min(
            self.params.trees_at_once, self.params.max_trees - len(self.trees)
        ):
            self._saplings[TreeBuilder(self.params, self.binning)] = 0
        updates = [
            (offset, builder.tree.splits[offset:], builder.wanted)
            for builder, offset in self._saplings.items()
        ]
        self._saplings = {
            builder: len(builder.tree.splits) for builder in self._saplings
        }
        oldest = next(iter(self._saplings), None)
        return (
            self._just_finished,
            updates,
            oldest.tree.leaves if oldest and not oldest.wanted else None,
        )

    def learn(
        self,
        validation_loss: float,
        histograms: np.ndarray,
        leaf_steps: np.ndarray | None,
    ) -> None:
        if self.validates and len(self.validation_losses) < len(self.trees):
            best_loss = (
                self.validation_losses[self.best_size - 1]
                if self.best_size
                else math.inf
            )
            self.validation_losses.append(validation_loss)
            if validation_loss < best_loss * (1 - 1e-9):
                self.best_size = len(self.trees)
        self._just_finished = None
        if leaf_steps is not None:
            oldest = next(iter(self._saplings))
            del self._saplings[oldest]
            self.trees.append(
                replace(oldest.tree, values=self.params.learning_rate * leaf_steps)
            )
            self._just_finished = self.trees[-1].value_of_node
            self.best_size = self.best_size if self.validates else len(self.trees)
        grow_trees(
            [builder for builder in self._saplings if builder.wanted],
            histograms.astype(float, copy=False),
        )


@dataclass(frozen=True)
class _BlockWorker:
    """Executor-side training logic.

    For each model, a block stores the residuals and each in-progress tree's node assignments and negative gradients.
    """

    losses: Sequence[Loss]
    bin_starts: np.ndarray

    def advanced(
        self, block: Block, passes: Sequence[dict[int, WorkerRequest]]
    ) -> Block:
        """Return the block with the finished trees and new splits from ``passes`` applied."""
        get_bins = bundles.columns(bundles.cast_to_index_dtype(block["bundles"]))
        states = {}
        for model_id in passes[-1]:
            residuals, trees = block["states"][model_id]
            for finished_values, updates, _ in (
                requests[model_id] for requests in passes
            ):
                if finished_values is not None:
                    residuals, trees = (
                        residuals - finished_values.take(trees[0][0]),
                        trees[1:],
                    )
                if len(updates) > len(trees):
                    grads = self.losses[model_id].pulls(
                        residuals[: block["training_rows"]]
                    )
                    trees = [*trees, (np.zeros(len(residuals), np.uint8), grads)]
                trees = [
                    (apply_splits(nodes, get_bins, *update[:2]), grads)
                    for (nodes, grads), update in zip(trees, updates)
                ]
            states[model_id] = residuals, trees
        return {**block, "states": states}

    def answers(
        self,
        block: Block,
        passes: Sequence[dict[int, WorkerRequest]],
        requests: dict[int, WorkerRequest],
    ) -> dict[int, WorkerResponse]:
        """Replay the pending ``passes`` on the block, then compute its responses to the latest ``requests``."""
        feature_bundles = bundles.cast_to_index_dtype(block["bundles"])
        num_train = block["training_rows"]
        responses = {}
        for model_id, (residuals, trees) in (
            self.advanced(block, passes) if passes else block
        )["states"].items():
            loss, (_, updates, leaves) = self.losses[model_id], requests[model_id]
            responses[model_id] = (
                float(loss.total(residuals[num_train:])),
                self._histograms(
                    feature_bundles,
                    trees,
                    [requested_nodes for _, _, requested_nodes in updates],
                ),
                leaves
                and loss.leaf_summary(
                    trees[0][0][:num_train], residuals[:num_train], leaves
                ),
            )
        return responses

    def merged(
        self, left: dict[int, WorkerResponse], right: dict[int, WorkerResponse]
    ) -> dict[int, WorkerResponse]:
        def merge_responses(
            loss: Loss, a: WorkerResponse, b: WorkerResponse
        ) -> WorkerResponse:
            summary = None if a[2] is None else loss.merged(a[2], b[2])
            return a[0] + b[0], _add_histograms(a[1], b[1]), summary

        return {
            model_id: merge_responses(
                self.losses[model_id], left[model_id], right[model_id]
            )
            for model_id in left
        }

    def concluded(
        self, responses: dict[int, WorkerResponse]
    ) -> dict[int, WorkerResponse]:
        """Replace each leaf summary, whose size grows with the row count, with one step per leaf."""
        return {
            model_id: (
                total_loss,
                histograms,
                None if summary is None else self.losses[model_id].leaf_steps(summary),
            )
            for model_id, (total_loss, histograms, summary) in responses.items()
        }

    def _histograms(
        self,
        feature_bundles: list[bundles.Bundle],
        trees: list,
        requested_nodes: list[list[int]],
    ) -> np.ndarray:
        node_inputs = [
            (nodes, grads, node)
            for (nodes, grads), tree_nodes in zip(trees, requested_nodes)
            for node in tree_nodes
        ]
        if not node_inputs:
            return np.empty((0, 2, self.bin_starts[-1]))
        node_rows = [
            np.flatnonzero(nodes[: len(grads)] == node)
            for nodes, grads, node in node_inputs
        ]
        grads = np.concatenate(
            [grads.take(rows) for (_, grads, _), rows in zip(node_inputs, node_rows)]
        )
        sum_by_bin = partial(
            bundles.histograms, feature_bundles, self.bin_starts, node_rows
        )
        if grads.dtype != bool:
            return np.stack(
                [sum_by_bin(np.ones(len(grads))), sum_by_bin(grads)], axis=1
            )
        # Pack both counts into one double, then unpack to the smallest dtype that fits to reduce data transfer.
        packed = sum_by_bin(grads * 2.0**26 + 1).astype(np.int64)
        dtype = np.min_scalar_type(max(map(len, node_rows)))
        return np.stack(
            [packed & 2**26 - 1, packed >> 26], axis=1, dtype=dtype, casting="unsafe"
        )


def _add_histograms(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two histograms, keeping counts in a compact dtype that does not overflow."""
    if left.dtype.kind == "f":
        return left + right
    return np.add(
        left, right, dtype=np.min_scalar_type(int(left.max()) + int(right.max()))
    )


def _encode_block(block: Block) -> Block:
    """Encode the block's features and sort training rows before validation rows."""
    order = np.argsort(block["is_held_out"], kind="stable")
    return {
        "features": [coded(values.take(order)) for values in block["features"].T],
        "target": block["target"][order],
        "subject": block["subject"][order],
        "training_rows": np.count_nonzero(~block["is_held_out"]),
    }


def _fit_binning(blocks: Blocks, features: Features, max_bins: int) -> Binning:
    sketch_size = max_bins * _SKETCH_POINTS_PER_BIN
    merge_sketches = partial(sketches.merged, size=sketch_size)
    binning_fields = blocks.conclude(
        lambda block: build_feature_sketch(
            block["features"], block["training_rows"], sketch_size
        ),
        merge_sketches,
        lambda sketch: vars(Binning.from_sketch(features, sketch, max_bins)),
    )
    return Binning(**binning_fields)


def _fit_base_predictions(blocks: Blocks, losses: Sequence[Loss]) -> list[float]:
    def summarise_targets(block: Block) -> list[np.ndarray]:
        targets = block["target"][: block["training_rows"]]
        return [
            loss.leaf_summary(np.zeros(len(targets), np.uint8), targets, [0])
            for loss in losses
        ]

    def merge_summaries(
        left: list[np.ndarray], right: list[np.ndarray]
    ) -> list[np.ndarray]:
        return [loss.merged(*pair) for loss, *pair in zip(losses, left, right)]

    def compute_base_scores(summaries: list[np.ndarray]) -> list[float]:
        return [
            float(loss.leaf_steps(summary)[0])
            for loss, summary in zip(losses, summaries)
        ]

    return blocks.conclude(summarise_targets, merge_summaries, compute_base_scores)


def _bin_block(block: Block, binning: Binning, base_scores: list[float]) -> Block:
    """Bin and bundle the block's features, and initialise each model's state."""
    return {
        "bundles": bundles.bundle_features(
            binning.apply_coded(block["features"]), block["subject"]
        ),
        "states": {
            model_id: (block["target"] - base, [])
            for model_id, base in enumerate(base_scores)
        },
        "training_rows": block["training_rows"],
    }
