"""Gradient-boosted trees with Poisson loss, which Spark ML does not offer.

Training uses data-parallel histogram boosting (Friedman, 2001; Chen and Guestrin, 2016): each pass
aggregates the residuals of all training rows into per-feature histograms on the cluster, and trees
grow best-first from them. There is no subsampling, and tree size is limited only by leaf count.

Growing trees sequentially would take one Spark job per tree level, or two thousand for 200 trees.
Tree growth is pipelined instead: each pass starts a tree, deepens those in progress, and finishes
the oldest. A tree therefore chooses its splits while its last few predecessors are still growing.
Its leaf values are exactly those of sequential boosting: a Newton step on the residuals after all
earlier trees, shrunk by the learning rate.
"""

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, substring

from curbcast.errors import CorruptRecordError
from curbcast.models import inputs
from curbcast.models.inputs import MODEL_INPUTS, TREE_INPUTS
from curbcast.models.training_rows import SMALL_BATCHES, TrainingRows
from curbcast.models.trees import (
    MAX_LEAVES,
    NEUTRAL_RANK,
    Bins,
    GrowingTree,
    Tree,
    predict_multipliers,
)
from curbcast.session import default_setting, materialize
from curbcast.sources import formats
from curbcast.sources.files import Location
from curbcast.sources.journal import read_json, to_json

# Clip Newton steps on the log scale, since they overshoot when the expected count is near zero.
MAX_LOG_STEP = 2.0
# Stop early when the relative drop in held-out loss over PATIENCE trees is below TOLERANCE.
PATIENCE, TOLERANCE = 10, 1e-3
_ABSORB_AFTER_TREES = 16


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for up to ``max_iter`` trees with up to ``max_leaf_nodes`` leaves each."""

    learning_rate: float = 0.05
    max_iter: int = 200
    max_leaf_nodes: int = 31
    l2_regularization: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.learning_rate <= 1:
            raise ValueError("learning_rate must be above 0 and at most 1")
        if self.max_iter < 1 or not 2 <= self.max_leaf_nodes <= MAX_LEAVES:
            raise ValueError(
                f"a model needs at least one tree of 2 to {MAX_LEAVES} leaves"
            )
        if not 0 <= self.l2_regularization < math.inf:
            raise ValueError("l2_regularization must be finite and not negative")


@dataclass(frozen=True, eq=False)
class BoostedModel:
    """Fitted model that predicts demand as the zone's level times ``exp(sum of leaf values)``."""

    params: BoostingParams
    zone_profiles: DataFrame
    bins: Bins
    trees: list[Tree]

    def transform(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a finite, non-negative demand prediction to rows with no missing features.

        Features are selected by name, so the DataFrame's column order does not matter.
        """
        bins, trees = self.bins, self.trees
        num_rankings = 1 + max((tree.ranking for tree in trees), default=0)

        @arrow_udf("double")
        def multiplier_udf(steps: pa.Array, ranks: pa.Array) -> pa.Array:
            cells = bins.cells(steps.flatten().to_numpy()).T.copy()
            row_ranks = np.frombuffer(b"".join(ranks.to_pylist()), np.uint8).reshape(
                -1, num_rankings
            )
            return pa.array(predict_multipliers(trees, cells, row_ranks.T))

        default_ranks = lit(bytes([NEUTRAL_RANK] * num_rankings))
        ranks = coalesce(substring("ranks", 1, num_rankings), default_ranks)
        prediction = (col("level") * multiplier_udf("steps", ranks)).alias(output)
        return inputs.with_model_inputs(rows, self.zone_profiles).select(
            *rows.columns, prediction
        )

    def save(self, folder: Location) -> None:
        """Write the model, including its feature order and bin edges, to a new folder."""
        staging_dir = folder.staging()
        formats.save(self.zone_profiles, staging_dir / "zone_profiles")
        payload = {
            "features": MODEL_INPUTS,
            "bins": {
                name: edges.tolist()
                for name, edges in zip(TREE_INPUTS[1:], self.bins.edges)
            },
            "params": asdict(self.params),
            "trees": [
                [
                    tree.masks.astype("<u8").tobytes().hex(),
                    tree.values.tolist(),
                    tree.ranking,
                ]
                for tree in self.trees
            ],
        }
        (staging_dir / "model.json").write_text(to_json(payload))
        staging_dir.move_to(folder)

    @classmethod
    def load(cls, folder: Location) -> "BoostedModel":
        """Load a saved model. Raise ``CorruptRecordError`` if it was trained on other features."""
        payload = read_json(folder / "model.json")
        if (tuple(payload["features"]), tuple(payload["bins"])) != (
            MODEL_INPUTS,
            TREE_INPUTS[1:],
        ):
            raise CorruptRecordError(
                f"{folder} was trained on other inputs: {payload['features']}"
            )
        return cls(
            BoostingParams(**payload["params"]),
            formats.read_folders(
                folder.spark, [folder / "zone_profiles"], inputs.ZONE_PROFILES
            ),
            Bins([np.array(edges) for edges in payload["bins"].values()]),
            [
                Tree(
                    np.frombuffer(bytes.fromhex(masks), "<u8"),
                    np.array(values),
                    ranking,
                )
                for masks, values, ranking in payload["trees"]
            ],
        )


def fit(rows: DataFrame, params: BoostingParams) -> BoostedModel:
    """Fit a model of ``target_trip_count`` on the zone and features of stored feature rows.

    Raises an error if there are no rows, or if any target is null, infinite or negative.
    """
    row_count = inputs.validate_and_count_targets(rows)
    profiles_df = inputs.zone_profiles(rows)
    inputs_df = inputs.with_model_inputs(rows, profiles_df)
    bins = inputs.fit_bins(inputs_df)
    with (
        default_setting(rows.sparkSession, *SMALL_BATCHES),
        TrainingRows(inputs_df, bins, row_count, params.seed) as data,
    ):
        trees = _boost(data, bins.widths, params)
        ranked_profiles_df = inputs.join_by_zone(profiles_df, data.ranks(), "inner")
        return BoostedModel(params, materialize(ranked_profiles_df), bins, trees)


def _boost(
    data: TrainingRows, bin_counts: list[int], params: BoostingParams
) -> list[Tree]:
    finished: list[Tree] = []
    growing: list[GrowingTree] = []
    num_applied, losses = 0, {}
    while len(finished) < params.max_iter:
        if len(finished) + len(growing) < params.max_iter:
            growing.append(
                GrowingTree(sum(bin_counts), params.max_leaf_nodes, data.ranking)
            )
        provisional = [_build_provisional_tree(tree, params) for tree in growing]
        unmeasured_counts = [tree.unmeasured for tree in growing]
        result = data.measure(
            finished[num_applied:],
            provisional,
            unmeasured_counts,
            params.l2_regularization,
        )

        losses[len(finished)] = result.held_out_deviance
        reference_loss = losses.get(len(finished) - PATIENCE, math.inf)
        if result.held_out_deviance >= reference_loss * (1 - TOLERANCE):
            return finished[: min(losses, key=losses.get)]

        oldest_is_complete = not growing[0].unmeasured
        leaf_offsets = np.cumsum(unmeasured_counts)
        for tree, *splits in zip(
            growing, *(np.split(array, leaf_offsets) for array in result.splits)
        ):
            if tree.unmeasured:
                tree.extend(*splits)
        if oldest_is_complete:
            values = _leaf_values(*result.by_leaf_of_first_tree, params)
            finished.append(growing.pop(0).with_values(values))
        if len(finished) - num_applied >= _ABSORB_AFTER_TREES:
            data.absorb(finished[num_applied:])
            num_applied = len(finished)
    return finished


def _build_provisional_tree(tree: GrowingTree, params: BoostingParams) -> Tree:
    """Snapshot a growing tree so later trees do not refit the residuals it already explains."""
    residual, expected = np.stack([leaf.sums for leaf in tree.leaves], axis=1)
    return tree.with_values(_leaf_values(residual, expected, params))


def _leaf_values(
    residual: np.ndarray, expected: np.ndarray, params: BoostingParams
) -> np.ndarray:
    hessian = np.maximum(expected + params.l2_regularization, np.finfo(np.float32).tiny)
    return params.learning_rate * np.clip(
        residual / hessian, -MAX_LOG_STEP, MAX_LOG_STEP
    )
