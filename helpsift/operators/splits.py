"""Deterministic samples, splits and folds that depend only on row keys and a seed, not on the file layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, lit, row_number, when

from helpsift.errors import InputError
from helpsift.functions.draws import seeded_uniform
from helpsift.operators.canonical import LABEL

SEED = 42


def sample_of_size(
    df: DataFrame, size: int, seed: int = SEED, key: str = "review_id"
) -> DataFrame:
    """Return a uniform sample of about ``size`` rows, or all rows if the input has at most that many."""
    if size < 0:
        raise InputError(f"a sample's size cannot be {size}")
    row_count = df.count()
    return (
        df
        if size >= row_count
        else df.filter(seeded_uniform(col(key), seed, "sample") < size / row_count)
    )


def is_held_out(
    split_name: str, share: float, seed: int = SEED, key: str = "review_id"
) -> Column:
    """Flag rows with probability ``share``, regardless of class. Each split name is sampled independently."""
    if not 0 <= share <= 1:
        raise InputError(
            f"the {split_name} share must lie between 0 and 1, not {share}"
        )
    return seeded_uniform(col(key), seed, split_name) < share


def with_split(
    df: DataFrame,
    split_name: str = "test",
    share: float = 0.2,
    seed: int = SEED,
    key: str = "review_id",
) -> DataFrame:
    """Add ``split`` without a shuffle: ``split_name`` for about ``share`` of each class, 'train' for the rest."""
    return df.withColumn(
        "split",
        when(is_held_out(split_name, share, seed, key), split_name).otherwise("train"),
    )


def with_folds(
    df: DataFrame,
    folds: int = 3,
    seed: int = SEED,
    stratified: bool = True,
    key: str = "review_id",
) -> DataFrame:
    """Add a cross-validation ``fold``. Fold sizes differ by at most one, within each class if ``stratified``.

    Rows are ordered by a seeded random value and assigned round-robin. The value is uniform, so equal-width
    buckets balance the load: each task numbers one bucket, offset by the row count of the preceding buckets.
    """
    if folds < 2:
        raise InputError(f"cross-validation needs at least two folds, not {folds}")
    num_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rand = seeded_uniform(col(key), seed, "fold")
    stratum = (
        when(col(LABEL) == 1, 1).when(col(LABEL) == 0, 0).otherwise(-1)
        if stratified
        else lit(0)
    )
    bucketed_df = df.withColumns(
        {"_stratum": stratum, "_draw": rand, "_slice": floor(rand * num_buckets)}
    )

    bucket_keys = ["_stratum", "_slice"]
    offset_window = (
        Window.partitionBy("_stratum")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Safe to broadcast: at most three strata times the number of buckets, regardless of input size.
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, F.sum("count").over(offset_window).alias("_start"))
    )
    row_num = coalesce("_start", lit(0)) + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_draw", key)
    )
    folds_df = bucketed_df.join(broadcast(offsets_df), bucket_keys).withColumn(
        "fold", (row_num % folds).cast("int")
    )
    return folds_df.drop(*bucket_keys, "_draw", "_start")
