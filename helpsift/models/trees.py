"""Histogram-based split finding for regression trees, and conversion of fitted trees to a Spark ML model."""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from helpsift.models.histograms import Bins, LevelSplits, HistogramRequest
from helpsift.models.learners import Boosting
from helpsift.sources.files import join_path
from helpsift.sources.scratch import temporary_folder

# Floating-point error alone can produce this much gain in a node whose rows all have the same residual.
_MIN_SPLIT_GAIN = 1e-12


class Tree:
    """The tree of one boosting round, grown level by level from the histograms for ``request`` until that is None."""

    def __init__(self, bins: Bins, learner: Boosting, round_index: int) -> None:
        self.weight = learner.learning_rate if round_index else 1.0
        self.levels: list[list[tuple[int, int, int]]] = []
        self._bins, self._learner = bins, learner
        self._random = np.random.default_rng([learner.seed % (1 << 64), round_index])
        self._totals: dict[int, list[float]] = {}
        self._gains: dict[int, float] = {}
        self._parent_sums: np.ndarray | None = None
        factor, offset = self._random.integers(1 << 32, size=2).tolist()
        sample_threshold = int(learner.row_share * 0xFFFFFFFF)
        self.request: HistogramRequest | None = HistogramRequest(
            self.levels, [1], factor | 1, offset, sample_threshold
        )

    def grow(self, histograms: np.ndarray) -> None:
        """Grow one level, choosing for each of the deepest nodes the split that most reduces residual variance."""
        bins, nodes = self._bins, list(self.request.nodes)
        sums = histograms[:, :, :-1].copy()
        sums[:, :, bins.zero] += histograms[:, :, -1:] - np.add.reduceat(
            sums, bins.first[:-1], axis=2
        )
        if self.levels:
            # Histogram subtraction: only the smaller child was aggregated; its sibling is the parent minus that child.
            nodes += [node ^ 1 for node in nodes]
            sums = np.concatenate([sums, self._parent_sums - sums], axis=1)
        cumulative = sums.cumsum(axis=2)
        total = cumulative[:, :, bins.first[1] - 1, None]
        left = cumulative - np.repeat(
            (cumulative - sums)[:, :, bins.first[:-1]], np.diff(bins.first), axis=2
        )
        right = total - left
        gains = self._gains_of(left, right)
        self._totals.setdefault(1, total[:, 0, 0].tolist())

        splits, smaller_children = [], {}
        # Compare in single precision so that ties go to the first candidate regardless of rounding error.
        for i, best_bin in enumerate(gains.astype(np.float32).argmax(axis=1).tolist()):
            if gains[i, best_bin] > _MIN_SPLIT_GAIN:
                node, feature = nodes[i], int(bins.feature[best_bin])
                splits.append((node, feature, best_bin - int(bins.first[feature])))
                self._gains[node] = float(gains[i, best_bin])
                self._totals |= {
                    2 * node: left[:, i, best_bin].tolist(),
                    2 * node + 1: right[:, i, best_bin].tolist(),
                }
                smaller_children[i] = 2 * node + int(
                    right[0, i, best_bin] < left[0, i, best_bin]
                )
        self.levels.append(splits)
        if splits and len(self.levels) < self._learner.depth:
            self._parent_sums, self.request = sums[
                :, list(smaller_children)
            ], self.request._replace(nodes=[*smaller_children.values()])
        else:
            self._parent_sums = self.request = None

    def steps(self) -> tuple[LevelSplits, np.ndarray]:
        """Return the splits and the tree's margin update for the rows in each bottom-level node."""
        margin_updates = np.zeros(2 << len(self.levels), np.float32)
        for leaf in self._totals.keys() - self._gains.keys():
            _, weight_sum, residual_sum = self._totals[leaf]
            margin_updates[leaf << (len(self.levels) + 1 - leaf.bit_length())] = (
                self.weight * residual_sum / weight_sum
            )
        return self.levels, margin_updates

    def nodes(self) -> np.ndarray:
        """Return one row of ``_NODE_FIELDS`` per node, root first. Split fields are -1 for leaves."""
        ids = {node: i for i, node in enumerate(sorted(self._totals, key=bin))}
        splits = {
            node: (
                self._gains[node],
                ids[2 * node],
                ids[2 * node + 1],
                feature,
                self._threshold(feature, split_bin),
            )
            for level in self.levels
            for node, feature, split_bin in level
        }
        return np.array(
            [
                (node_id, *self._totals[node], *splits.get(node, [-1] * 5))
                for node, node_id in ids.items()
            ]
        )

    def _threshold(self, feature: int, split_bin: int) -> float:
        return self._bins.upper[self._bins.first[feature] + split_bin]

    def _gains_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        learner = self._learner
        num_features = len(self._bins.zero)
        feature_mask = np.arange(num_features) < math.ceil(
            learner.feature_share * num_features
        )
        is_sampled = self._random.permuted(
            np.tile(feature_mask, (left.shape[1], 1)), axis=1
        )
        is_valid = is_sampled[:, self._bins.feature] & (
            np.minimum(left[0], right[0]) >= learner.min_leaf_rows
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                left[1]
                * right[1]
                * ((left[2] / left[1] - right[2] / right[1]) / (left[1] + right[1]))
                ** 2
            )
        return np.where(is_valid & (gains >= learner.min_gain), gains, 0)


_NODE_FIELDS = (
    "id",
    "row_count",
    "weight",
    "pull",
    "gain",
    "left_id",
    "right_id",
    "feature",
    "threshold",
)
# Split finding does not need the squared residuals, so they are not aggregated and node impurity is saved as NaN.
_SAVED_NODE_SQL = """struct(
    int(id) AS id, pull / weight AS prediction, double('NaN') AS impurity,
    array(weight, pull, double('NaN')) AS impurityStats, bigint(row_count) AS rawCount, gain,
    int(left_id) AS leftChild, int(right_id) AS rightChild,
    struct(
        int(feature) AS featureIndex, if(feature < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


def to_spark_model(
    spark: SparkSession,
    trees: Sequence[tuple[float, np.ndarray]],
    learner: Boosting,
    num_features: int,
) -> GBTClassificationModel:
    """Build a Spark ML model from (weight, nodes) pairs by writing them in its persistence format and loading it."""

    def build_metadata(
        class_name: str, params: dict[str, object], **extra_fields: int
    ) -> str:
        identity = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": f"{class_name.split('.')[1]}_{uuid.uuid4().hex[:12]}",
        }
        provenance = {"timestamp": int(time.time() * 1000), "sparkVersion": version}
        return json.dumps(
            {
                **identity,
                **provenance,
                "paramMap": params,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    version = spark.version
    params = {
        key.name: value for key, value in learner.estimator().extractParamMap().items()
    }
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        params,
        numFeatures=num_features,
        numTrees=len(trees),
    )
    weights, nodes = zip(*trees, strict=True)
    tree_ids = np.arange(len(trees), dtype=np.int32)
    tree_metadata = [
        build_metadata(
            "regression.DecisionTreeRegressionModel", {"maxDepth": learner.depth}
        )
        for _ in trees
    ]
    trees_df = spark.createDataFrame(
        pa.table(
            {
                "treeID": tree_ids,
                "metadata": tree_metadata,
                "weights": np.array(weights, float),
            }
        )
    )
    node_columns = dict(zip(_NODE_FIELDS, np.concatenate(nodes).T, strict=True))
    nodes_df = spark.createDataFrame(
        pa.table({"treeID": np.repeat(tree_ids, [*map(len, nodes)]), **node_columns})
    )
    with temporary_folder(spark, "trees") as model_dir:
        spark.range(0, 1, 1, 1).select(lit(model_metadata)).write.text(
            join_path(model_dir, "metadata")
        )
        trees_df.coalesce(1).write.parquet(join_path(model_dir, "treesMetadata"))
        nodes_df.coalesce(1).selectExpr("treeID", _SAVED_NODE_SQL).write.parquet(
            join_path(model_dir, "data")
        )
        return GBTClassificationModel.load(model_dir)
