"""Column resolution for DataFrames whose schema is only known at runtime."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, DataType, NumericType

from helpsift.errors import InputError
from helpsift.functions.names import named, get_existing_columns
from helpsift.operators.canonical import LABEL, to_canonical_reviews, with_numeric_price
from helpsift.operators.ordered import with_position
from helpsift.sources.scratch import materialize

log = logging.getLogger("helpsift")


class ColumnSpec(NamedTuple):
    """A canonical column's data type, candidate source names, and default value when it is missing."""

    data_type: str
    candidates: tuple[str, ...]
    default: Any = None


# Column names seen in review exports, in priority order.
COLUMN_SPECS = {
    "review_id": ColumnSpec(
        "string", ("review_id", "id", "asin", "reviewerID", "item_id", "_id")
    ),
    "review_text": ColumnSpec(
        "string",
        ("review_text", "review_body", "reviewText", "text", "body", "content"),
        "",
    ),
    "user_id": ColumnSpec(
        "string", ("user_id", "reviewerID", "reviewer_id", "customer_id")
    ),
    "product_id": ColumnSpec("string", ("product_id", "asin", "item_id")),
    "star_rating": ColumnSpec("double", ("star_rating", "overall", "rating", "stars")),
    "price": ColumnSpec("double", ("price", "product_price", "item_price")),
}
TEXT_COLUMNS = ("review_text", "review_body", "reviewText", "text")
# ID candidates that uniquely identify a review. The others are product and user IDs, which can repeat.
ROW_KEY_CANDIDATES = ("review_id", "id", "_id", "line_no")

# Columns derived from the votes, which would leak the label.
LEAKY_COLUMNS = (
    "helpful_vote",
    "helpful_votes",
    "total_votes",
    "helpful_ratio",
    "vote_ratio",
    "is_helpful_times_len",
    "helpfulness_x_length",
    "label_ratio",
    "probability_helpful",
    "helpful",
    "target_helpful",
)

# Substrings that identify ID and text columns, which are excluded from features even when numeric.
NON_FEATURE_PATTERNS = ("_id", "text", "cleaned")


@dataclass(frozen=True)
class ColumnNames:
    """Overrides for the default input column names of a model job.

    Attributes:
        id_column: The column that identifies a review. If the input has none, IDs are derived from row content.
        label_column: The binary label column (0 or 1).
        features_column: A column containing a precomputed feature vector or numeric array.
    """

    id_column: str | None = None
    label_column: str | None = None
    features_column: str | None = None

    def given(self) -> dict[str, str]:
        """Return the explicitly configured column names."""
        return {role: name for role, name in asdict(self).items() if name}

    def found_in(self, df: DataFrame) -> ColumnNames:
        """Resolve the column names for ``df``, using defaults for any that are not configured."""
        defaults = asdict(CANONICAL_NAMES) | {
            "id_column": find_first_column(df, ROW_KEY_CANDIDATES)
            or CANONICAL_NAMES.id_column
        }
        return ColumnNames(**defaults | self.given())

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Add a row key, and map the label (if present) and feature vector to their canonical names."""
        result = with_row_key(df, self.id_column)
        vector_column = CANONICAL_NAMES.features_column
        if self.label_column in df.columns:
            is_numeric = isinstance(df.schema[self.label_column].dataType, NumericType)
            label = named(self.label_column)
            result = result.withColumn(
                LABEL, label if is_numeric else label.cast("int")
            )
        if self.features_column not in (None, vector_column):
            require_columns(df, [self.features_column], "the model")
            result = result.withColumn(vector_column, named(self.features_column))
        if vector_column in result.columns and _is_numeric_array(
            result.schema[vector_column].dataType
        ):
            result = result.withColumn(vector_column, array_to_vector(vector_column))
        return result


CANONICAL_NAMES = ColumnNames("review_id", LABEL, "features")


def find_first_column(df: DataFrame, candidates: Iterable[str | None]) -> str | None:
    """Return the first candidate column that exists in ``df``, or None."""
    return next(iter(get_existing_columns(df, candidates)), None)


def find_source_column(df: DataFrame, canonical_name: str) -> str | None:
    """Return the source column that maps to a canonical column, or None."""
    return find_first_column(df, COLUMN_SPECS[canonical_name].candidates)


def find_text_column(df: DataFrame, preferred: str | None = None) -> str | None:
    """Return the preferred text column if it exists, otherwise the first match in ``TEXT_COLUMNS``."""
    return find_first_column(df, (preferred, *TEXT_COLUMNS))


def require_columns(df: DataFrame, names: Iterable[str], purpose: str) -> None:
    """Raise a descriptive ``InputError`` if any of the columns is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise InputError(
            f"{purpose} needs the columns {missing}; the input has {df.columns}"
        )


def with_missing_columns(
    df: DataFrame, names: Iterable[str], data_type: str, default: Any = None
) -> DataFrame:
    """Add any missing columns, filled with ``default`` cast to ``data_type``."""
    return df.withColumns(
        {name: lit(default).cast(data_type) for name in names if name not in df.columns}
    )


def fill_nulls(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with per-column defaults, skipping columns that are not in ``df``."""
    fill_values = {
        name: value for name, value in defaults.items() if name in df.columns
    }
    return df.fillna(fill_values) if fill_values else df


def resolve_canonical_columns(
    df: DataFrame, canonical_names: Sequence[str] = tuple(COLUMN_SPECS)
) -> DataFrame:
    """Add the canonical columns, populating each from its first matching source column."""
    sources = {name: find_source_column(df, name) for name in canonical_names}
    if "review_id" in sources and sources["review_id"] is None:
        log.warning(
            "none of %s is an id column; review ids are derived from the rows' content",
            df.columns,
        )
        df, sources["review_id"] = with_content_ids(df), "review_id"
    values = {
        name: col(source) if source else lit(COLUMN_SPECS[name].default)
        for name, source in sources.items()
    }
    return df.withColumns(
        {
            name: value.try_cast(COLUMN_SPECS[name].data_type)
            for name, value in values.items()
        }
    )


def normalize_export(export: DataFrame) -> DataFrame:
    """Convert an export to canonical reviews. A missing ID is generated; other missing columns are not added."""
    if "product_id" not in export.columns:
        export = export.withColumnRenamed("parent_asin", "product_id")
    keyed = with_row_key(export)
    if "review_id" not in export.columns:
        keyed = keyed.withColumn(
            "review_id", col("review_id").cast(COLUMN_SPECS["review_id"].data_type)
        )
    to_resolve = [
        name
        for name in COLUMN_SPECS
        if find_source_column(keyed, name) and name not in keyed.columns
    ]
    return to_canonical_reviews(
        with_numeric_price(resolve_canonical_columns(keyed, to_resolve))
    )


def with_row_key(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """Set ``review_id`` from ``id_column``, falling back to ``ROW_KEY_CANDIDATES`` and then a content-based ID."""
    if id_column not in (None, "review_id"):
        require_columns(df, [id_column], "telling reviews apart")
    source = find_first_column(df, [id_column, *ROW_KEY_CANDIDATES])
    if source is None:
        log.warning(
            "none of %s identifies a review; review ids are derived from the rows' content",
            df.columns,
        )
        return with_content_ids(df)
    return df if source == "review_id" else df.withColumn("review_id", named(source))


def deduplicate_reviews(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """Deduplicate reviews, keeping the ID that ``with_row_key`` assigns to the first occurrence."""
    keyed = with_row_key(df, id_column)
    key_column = find_first_column(df, [id_column, *ROW_KEY_CANDIDATES])
    return (
        keyed.dropDuplicates(["review_id"])
        if key_column
        else keyed.filter(col("review_id").endswith("-1"))
    )


def with_content_ids(df: DataFrame, id_column: str = "review_id") -> DataFrame:
    """Add a unique, deterministic string ID: the row's hash plus its sequence number among duplicates."""
    row = struct(*map(named, df.columns))
    ts_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    digest = sha2(
        to_json(
            row,
            {
                "timeZone": "UTC",
                "timestampFormat": ts_format,
                "timestampNTZFormat": ts_format,
            },
        ),
        256,
    )
    # Duplicates are interchangeable, so any unique value works as a tiebreaker once it is materialized.
    hashed = df.select(
        digest.alias("_digest"),
        monotonically_increasing_id().alias("_copy"),
        row.alias("_row"),
    )
    numbered = with_position(materialize(hashed, "copies"), ["_copy"], ["_digest"])
    return numbered.select(
        "_row.*", concat_ws("-", "_digest", "position").alias(id_column)
    )


def drop_leaky_columns(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Drop columns known to leak the label, except those in ``keep``."""
    leaky_columns = [
        name
        for name in df.columns
        if name.lower() in LEAKY_COLUMNS and name not in keep
    ]
    if leaky_columns:
        log.info("dropping columns that leak the label: %s", leaky_columns)
    return df.drop(*leaky_columns)


def get_numeric_feature_columns(
    df: DataFrame, exclude: Iterable[str | None] = (), required: bool = True
) -> list[str]:
    """Return the numeric columns in schema order, excluding ID, text, label and known leaky columns."""
    excluded = {
        "is_helpful",
        "line_no",
        find_source_column(df, "review_id"),
        *exclude,
        *LEAKY_COLUMNS,
    }
    excluded_lower = {name.lower() for name in excluded if name}
    feature_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name.lower() not in excluded_lower
        and not any(pattern in field.name.lower() for pattern in NON_FEATURE_PATTERNS)
    ]
    if required and not feature_columns:
        raise InputError(
            f"none of the columns {df.columns} is a usable numeric feature"
        )
    return feature_columns


def _is_numeric_array(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    )
