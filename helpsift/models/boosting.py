"""Gradient boosting with one Spark aggregation per tree level.

The loss, bins, splits, leaves and resulting model match Spark ML's ``GBTClassifier``. That estimator scans every
dimension of every row at every level, and trains one configuration at a time from scratch. Here rows stay sparse,
only the smaller child of a split is aggregated, configurations share passes over the data, and training can resume.
Rows stay on the executors; the driver only collects histograms, whose size is independent of the row count.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    unwrap_udt,
    when,
    xxhash64,
)

from helpsift.errors import InputError
from helpsift.models.assembly import FEATURES, get_vector_size
from helpsift.models.binning import fit_bins
from helpsift.models.histograms import (
    Bins,
    add_summaries,
    serialize_blocks,
    compute_histograms,
    update_margins,
)
from helpsift.models.learners import Boosting
from helpsift.models.trees import Tree, to_spark_model
from helpsift.operators.canonical import LABEL
from helpsift.operators.sizing import SMALL_BYTES
from helpsift.operators.weights import WEIGHT
from helpsift.sources.files import join_path, mounted_folder
from helpsift.sources.scratch import temporary_folder

# Below this many values per task, startup overhead exceeds the task's run time.
TASK_VALUES = 5_000_000
# Reapplying the last few trees in each pass is cheaper than caching the margins after every round.
ROUNDS_PER_CACHE = 4
# That only holds while rows per task times the number of reapplied trees stays below this threshold.
REPLAYED_ROWS = 300_000
# Checkpoint interval for rows and their margins, which bounds recomputation after an executor is lost.
ROUNDS_PER_CHECKPOINT = 40
# Maximum number of partition results merged by a single reducer.
FAN_IN = 64


@dataclass(eq=False)
class FitState:
    """One configuration's finished trees, in-progress tree and, with early stopping, validation PR AUC per round."""

    number: int
    learner: Boosting
    growing: Tree
    trees: list[tuple[float, np.ndarray]] = field(default_factory=list)
    areas: list[float] = field(default_factory=list)

    @property
    def getNumTrees(self) -> int:
        """The number of finished trees, named to match Spark ML's models."""
        return len(self.trees)


class Booster:
    """Trains several configurations (``fits``) on the same binned rows, ``count`` of which are training rows."""

    def __init__(
        self, rows: DataFrame, bins: Bins, learners: Sequence[Boosting], count: int
    ) -> None:
        self.fits = [
            FitState(fit_id, learner, Tree(bins, learner, 0))
            for fit_id, learner in enumerate(learners)
        ]
        self._spark, self._bins = rows.sparkSession, bins
        self._shared_bins = bins_bc = self._spark.sparkContext.broadcast(tuple(bins))
        self._rounds = 0
        self._checkpoint = ExitStack()
        self._cached = []
        self._files = ExitStack()
        folder = mounted_folder(
            self._spark,
            self._files.enter_context(temporary_folder(self._spark, "binned")),
        )
        pickled = rows.mapInArrow(
            lambda batches: serialize_blocks(batches, Bins(*bins_bc.value), folder),
            "block binary",
        )
        self._blocks = pickled.rdd.map(lambda row: pickle.loads(row.block))
        self._count, self._tasks = count, self._blocks.getNumPartitions()
        self._cache()

    def grow(self, fits: Sequence[FitState], rounds: int) -> None:
        """Add up to ``rounds`` trees to each given fit, without exceeding its configured maximum."""
        for _ in range(rounds):
            fits = [fit for fit in fits if fit.getNumTrees < fit.learner.rounds]
            if not fits:
                return
            while pending_fits := [fit for fit in fits if fit.growing.request]:
                self._grow_level(pending_fits)
            self._finish_round(fits)
            if eval_fits := [fit for fit in fits if fit.learner.early_stopping]:
                self._grow_level(fits, eval_fits)

    def model(self, fit: FitState, rounds: int | None = None) -> GBTClassificationModel:
        """Build a Spark ML model from a fit's first ``rounds`` trees, or all of them by default."""
        return to_spark_model(
            self._spark, fit.trees[:rounds], fit.learner, len(self._bins.zero)
        )

    def close(self) -> None:
        """Unpersist cached data and delete temporary files."""
        self._release(keep=0)
        self._checkpoint.close()
        self._files.close()
        self._shared_bins.unpersist()

    def _grow_level(
        self, fits: Sequence[FitState], eval_fits: Sequence[FitState] = ()
    ) -> None:
        bins_bc, blocks = self._shared_bins, self._blocks
        requests = {fit.number: fit.growing.request for fit in fits}
        eval_ids = [fit.number for fit in eval_fits]
        partials = blocks.mapPartitions(
            lambda part: [
                compute_histograms(part, Bins(*bins_bc.value), requests, eval_ids)
            ]
        )
        if self._tasks <= FAN_IN:
            histograms = reduce(add_summaries, partials.collect())
        else:
            histograms = partials.treeReduce(
                add_summaries, math.ceil(math.log(self._tasks, FAN_IN))
            )
        self._release(keep=1)
        for fit in fits:
            fit.growing.grow(histograms["sums", fit.number])
        for fit in eval_fits:
            fit.areas.append(
                _pr_area(*histograms.get(("scores", fit.number), np.zeros((2, 1))))
            )

    def _finish_round(self, fits: Sequence[FitState]) -> None:
        bins_bc = self._shared_bins
        steps = {fit.number: fit.growing.steps() for fit in fits}
        for fit in fits:
            fit.trees.append((fit.growing.weight, fit.growing.nodes()))
            fit.growing = Tree(self._bins, fit.learner, fit.getNumTrees)
        if self._rounds and not self._rounds % ROUNDS_PER_CHECKPOINT:
            self._store()
        self._rounds += 1
        self._blocks = self._blocks.map(
            lambda block: update_margins(block, Bins(*bins_bc.value), steps)
        )
        self._replayed += len(fits) * self._count / self._tasks
        if not self._rounds % ROUNDS_PER_CACHE or self._replayed >= REPLAYED_ROWS:
            self._cache()

    def _store(self) -> None:
        """Checkpoint the blocks, preserving partitions. Unlike Spark's checkpointing, this deletes the previous copy."""
        sc = self._spark.sparkContext
        blocks = self._blocks
        with self._checkpoint.pop_all():
            path = join_path(
                self._checkpoint.enter_context(
                    temporary_folder(self._spark, "margins")
                ),
                "blocks",
            )
            blocks.saveAsPickleFile(path, batchSize=1)
        files = (
            join_path(path, f"part-{partition_id:05}")
            for partition_id in range(blocks.getNumPartitions())
        )
        self._blocks = sc.union([sc.pickleFile(file, 1).coalesce(1) for file in files])
        self._cache()

    def _cache(self) -> None:
        self._replayed = 0.0
        self._cached.append(self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


@contextmanager
def boosting(
    training: DataFrame,
    learners: Sequence[Boosting],
    held_out: DataFrame | None = None,
    core_share: float = 1.0,
) -> Iterator[Booster]:
    """Yield a booster for labelled, weighted vectors, partitioned evenly over ``core_share`` of the cores or more if needed."""
    rows = _flatten_rows(training, is_held_out=False)
    max_value, min_value = (
        coalesce(array_fn("values"), lit(0.0)) for array_fn in (array_max, array_min)
    )
    is_valid = (
        col("values").isNotNull() & (max_value < math.inf) & (min_value > -math.inf)
    )
    num_rows, num_valid, num_values = rows.agg(
        F.count("*"), count_if(is_valid), F.sum(array_size("values"))
    ).first()
    if not num_rows or num_valid < num_rows:
        raise InputError(
            f"boosting needs rows without null, NaN or infinite features, but {num_valid} of {num_rows} are"
        )
    bins = fit_bins(rows, num_rows, get_vector_size(training))

    num_cores = math.ceil(
        rows.sparkSession.sparkContext.defaultParallelism * core_share
    )
    num_waves = math.ceil(
        (2 * num_values + 4 * len(learners) * num_rows) / (2 * SMALL_BYTES * num_cores)
    )
    num_partitions = min(
        num_waves * num_cores, 1 + num_values * len(learners) // TASK_VALUES
    )
    if held_out is not None:
        rows = rows.unionByName(_flatten_rows(held_out, is_held_out=True))
    with closing(
        Booster(rows.repartition(num_partitions, "key"), bins, learners, num_rows)
    ) as booster:
        yield booster


def _flatten_rows(rows: DataFrame, is_held_out: bool) -> DataFrame:
    """Select the boosting inputs. Sampling uses ``key``, which is independent of partitioning if ``review_id`` exists."""
    vector = unwrap_udt(FEATURES)
    row_id = (
        col("review_id")
        if "review_id" in rows.columns
        else monotonically_increasing_id()
    )
    return rows.select(
        xxhash64(row_id, when(row_id.isNull(), vector)).alias("key"),
        (2 * col(LABEL) - 1).cast("byte").alias("sign"),
        col(WEIGHT).cast("double").alias("weight"),
        vector["indices"].alias("indices"),
        vector["values"].alias("values"),
        lit(is_held_out).alias("is_held_out"),
    )


def _pr_area(unhelpful: np.ndarray, helpful: np.ndarray) -> float:
    """Return PR AUC from class counts by ascending score, as in ``ranking.compute_binned_auc``; 0 if a class is missing."""
    if not unhelpful.any() or not helpful.any():
        return 0.0
    nonempty_bins = np.flatnonzero((unhelpful > 0) | (helpful > 0))[::-1]
    tp, fp = (
        counts[nonempty_bins].cumsum(dtype=float) for counts in (helpful, unhelpful)
    )
    precision = tp / (tp + fp)
    auc = (
        helpful[nonempty_bins] * (precision + np.r_[precision[0], precision[:-1]])
    ).sum() / (2 * tp[-1])
    # Round so that summation order can't make a tie look like an improvement.
    return round(float(auc), 12)
