"""Candidate split thresholds: midpoints for low-cardinality features, weighted quantiles otherwise."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, get, posexplode

from helpsift.functions.draws import seeded_uniform
from helpsift.models.histograms import MAX_BINS, Bins
from helpsift.operators.splits import SEED
from helpsift.sources.scratch import temporary_table

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate sample size for computing bin edges, as in Spark ML's trees. All rows are still binned and trained on.
QUANTILE_ROWS = 10_000


def fit_bins(df: DataFrame, row_count: int, num_features: int) -> Bins:
    """Compute feature bins from rows with a ``key``, a ``weight`` and a vector's ``indices`` and ``values``."""
    sampled = df.filter(
        seeded_uniform(col("key"), SEED, "bins") < QUANTILE_ROWS / row_count
    )
    with temporary_table(sampled, "quantile-rows") as sample:
        total_weight = sample.agg(F.sum("weight")).first()[0]
        entries = sample.select(
            "weight", "indices", posexplode("values").alias("at", "value")
        ).filter("value != 0")
        index = coalesce(get("indices", col("at")), "at")
        value_weights = entries.groupBy(index.alias("feature"), "value").sum("weight")
        by_feature = value_weights.groupBy("feature").agg(
            collect_list(array("value", "sum(weight)"))
        )
        thresholds = by_feature.rdd.mapValues(
            lambda pairs: _compute_bin_thresholds(pairs, total_weight)
        ).collectAsMap()
    upper_edges = [
        np.append(thresholds.get(feature, []), np.inf)
        for feature in range(num_features)
    ]
    offsets = np.cumsum([0, *map(len, upper_edges)])
    zero_bins = offsets[:-1] + [np.searchsorted(edges, 0) for edges in upper_edges]
    return Bins(
        np.repeat(np.arange(num_features), np.diff(offsets)),
        np.concatenate(upper_edges),
        offsets,
        zero_bins,
    )


def _compute_bin_thresholds(
    value_weights: Sequence[Sequence[float]], total_weight: float
) -> np.ndarray:
    """Return one feature's interior bin edges. Any weight not covered by its values is assigned to 0."""
    zero_weight = total_weight - sum(weight for _, weight in value_weights)
    values, weights = np.array(
        sorted(
            [
                *value_weights,
                *([[0.0, zero_weight]] if zero_weight > 1e-9 * total_weight else []),
            ]
        )
    ).T
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    ranks = np.arange(1, MAX_BINS)
    # Round so that summation order can't shift a quantile that lands exactly on the centre of a value's weight.
    centres = np.round(
        (weights.cumsum() - weights / 2)[1:] / total_weight * MAX_BINS, 9
    )
    # Quantiles that collide on one heavily weighted value are shifted to the following midpoints.
    indices = (
        np.maximum.accumulate(np.searchsorted(centres, ranks, side="right") - ranks)
        + ranks
    )
    return midpoints[indices[indices < len(midpoints)]]
