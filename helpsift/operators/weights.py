"""Class weights that balance the minority class of helpful reviews against all other reviews."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, greatest, least, lit, when

from helpsift.errors import InputError
from helpsift.functions.numbers import safe_divide
from helpsift.operators.canonical import LABEL
from helpsift.operators.splits import SEED, with_split

WEIGHT = "weight"
WEIGHT_RANGE = (0.1, 10.0)

# 'balanced', 'auto' (balanced, clamped to WEIGHT_RANGE), 'none', or an explicit weight for helpful rows.
Weighting = str | float


class ClassCounts(NamedTuple):
    """Row counts of both classes in a training set."""

    helpful: int
    not_helpful: int

    def helpful_weight(self, weighting: Weighting = "auto") -> float:
        """Return the weight of a helpful row, relative to a weight of 1 for all other rows."""
        balanced, (min_weight, max_weight) = (
            self.not_helpful / self.helpful,
            WEIGHT_RANGE,
        )
        presets = {
            "balanced": balanced,
            "auto": min(max(balanced, min_weight), max_weight),
            "none": 1.0,
        }
        try:
            weight = presets[weighting] if weighting in presets else float(weighting)
        except ValueError:
            raise InputError(
                f"weighting must be a number or one of {list(presets)}, not {weighting!r}"
            ) from None
        if not weight > 0:
            raise InputError(f"the helpful rows' weight must be positive, not {weight}")
        return weight


def count_classes(df: DataFrame, is_training: Column | bool = True) -> ClassCounts:
    """Count training rows per class. Raise ``InputError`` if a class is missing or any label is not 0, 1 or null."""
    label = col(LABEL)
    count_exprs = (count_if((label == value) & is_training) for value in (1, 0))
    positive_count, negative_count, invalid_count = df.agg(
        *count_exprs, count_if(~label.isin(0, 1))
    ).first()
    if invalid_count:
        raise InputError(f"{invalid_count} labels are neither 0 nor 1")
    if not positive_count or not negative_count:
        raise InputError(
            f"training needs both classes, but has {positive_count} helpful and {negative_count} other rows"
        )
    return ClassCounts(positive_count, negative_count)


def clamped_weight(positive_count: Column, negative_count: Column) -> Column:
    """Return the 'auto' weight as an expression over the class counts, or 1 if there are no helpful rows."""
    min_weight, max_weight = map(lit, WEIGHT_RANGE)
    return least(
        greatest(safe_divide(negative_count, positive_count, default=1.0), min_weight),
        max_weight,
    )


def class_weight(
    helpful_weight: Column | float, is_training: Column | bool = True
) -> Column:
    """Return ``helpful_weight`` for helpful training rows and 1 for all other rows."""
    return when((col(LABEL) == 1) & is_training, helpful_weight).otherwise(1.0)


def with_weighted_validation_split(
    df: DataFrame, share: float = 0.1, seed: int = SEED, weighting: Weighting = "auto"
) -> DataFrame:
    """Hold out a share of each class as 'validation' and add class weights for the remaining 'train' rows."""
    split_df = with_split(df, "validation", share, seed)
    is_training = col("split") == "train"
    weight = count_classes(split_df, is_training).helpful_weight(weighting)
    return split_df.withColumn(WEIGHT, class_weight(weight, is_training))
