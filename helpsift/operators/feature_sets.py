"""Named metadata feature sets, and a single entry point for adding them to canonical reviews."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from helpsift.errors import InputError
from helpsift.operators import categories, row_features
from helpsift.operators.canonical import LABEL, get_missing_catalog_fields, with_catalog
from helpsift.operators.history import (
    ENTITY_KEYS,
    Entity,
    helpful_ratio,
    history_features,
    build_history_table,
    with_training_label_counts,
)
from helpsift.operators.joins import lookup_join
from helpsift.operators.sentiment import SENTIMENT_SCORES, with_sentiment
from helpsift.operators.sizing import sample_for_skew_detection

FeatureSet = Literal["baseline", "v1", "v2", "v3", "full"]
FeatureGroup = Literal["user", "product", "temporal", "category", "interactions"]

# Each set extends the previous one.
BASELINE_FEATURES = ("star_rating", "review_length", "review_length_log")
V1_FEATURES = (
    *BASELINE_FEATURES,
    "rating_deviation",
    "is_long_review",
    "user_review_count",
    "product_review_count",
)
V2_FEATURES = (
    *V1_FEATURES,
    *(
        "user_avg_rating",
        "user_helpful_ratio",
        "product_avg_rating",
        "product_helpful_ratio",
    ),
    *("price", "price_log", "product_avg_rating_meta", "product_total_ratings"),
)
V3_FEATURES = (
    *V2_FEATURES,
    *("has_metadata", "has_price", "has_product_rating", "is_expensive"),
    *(
        "user_consistency",
        "meta_review_rating_gap",
        "category_review_count",
        "is_popular_category",
    ),
)
FULL_FEATURES = (
    *V3_FEATURES,
    *("user_avg_review_length", "product_avg_review_length", "product_rating_stddev"),
    *("day_of_week", "is_weekend", "is_peak_hour", "is_holiday_season", "quarter"),
    *(
        "rating_x_length",
        "user_product_activity",
        "price_x_rating",
        "user_experience_score",
    ),
    *("category_price_percentile", "category_rating_percentile"),
)
FEATURE_SETS: dict[FeatureSet, tuple[str, ...]] = {
    "baseline": BASELINE_FEATURES,
    "v1": V1_FEATURES,
    "v2": V2_FEATURES,
    "v3": V3_FEATURES,
    "full": FULL_FEATURES,
}

_HISTORY_FEATURE_SUFFIXES = (
    "review_count",
    "avg_rating",
    "avg_review_length",
    "rating_stddev",
    "consistency",
    "helpful_ratio",
)
FEATURE_GROUPS: dict[FeatureGroup, tuple[str, ...]] = {
    "user": tuple(f"user_{name}" for name in _HISTORY_FEATURE_SUFFIXES),
    "product": (
        *(f"product_{name}" for name in _HISTORY_FEATURE_SUFFIXES),
        "meta_review_rating_gap",
    ),
    "temporal": tuple(row_features.TEMPORAL_FORMULAS),
    "category": categories.RANK_FEATURES,
    "interactions": tuple(row_features.INTERACTION_FORMULAS),
}

_CATEGORY_FEATURES = {*categories.MEDIAN_FEATURES, *categories.RANK_FEATURES}

# Input columns for each feature that does not come directly from user or product history.
_FEATURE_DEPENDENCIES = {
    **{
        name: row_features.get_input_columns(formula)
        for name, formula in row_features.REVIEW_FORMULAS.items()
    },
    **{
        name: row_features.get_input_columns(formula)
        for name, formula in row_features.JOINED_FORMULAS.items()
    },
    **dict.fromkeys(_CATEGORY_FEATURES, categories.CATEGORY_INPUTS),
}


@dataclass(frozen=True)
class HistoryTables:
    """Per-entity tables from ``build_history_table``, and whether to use leave-one-out label counts."""

    tables: Mapping[Entity, DataFrame]
    leave_own_out: bool

    @classmethod
    def of(cls, reviews: DataFrame, wanted: Iterable[str]) -> HistoryTables:
        """Build history for training data, computing all statistics from ``reviews``."""
        tables = {
            entity: build_history_table(
                reviews, entity, with_length=f"{entity}_avg_review_length" in wanted
            )
            for entity, key in ENTITY_KEYS.items()
            if {key, "star_rating"} <= set(reviews.columns)
        }
        return cls(tables, leave_own_out=True)

    @classmethod
    def of_unseen(
        cls,
        reviews: DataFrame,
        wanted: Iterable[str],
        training: Mapping[Entity, DataFrame],
    ) -> HistoryTables:
        """Build history for test data, with activity from ``reviews`` and label counts from training only."""
        activity = cls.of(reviews.drop(LABEL), wanted).tables
        tables = {
            entity: with_training_label_counts(table, training[entity], entity)
            for entity, table in activity.items()
        }
        return cls(tables, leave_own_out=False)


def feature_names(
    feature_set: FeatureSet = "v2", without: Iterable[FeatureGroup] = ()
) -> list[str]:
    """Return a feature set's columns, excluding the groups in ``without`` and features derived from them."""
    if feature_set not in FEATURE_SETS:
        raise InputError(
            f"feature set must be one of {list(FEATURE_SETS)}, not {feature_set!r}"
        )
    excluded = {name for group in without for name in FEATURE_GROUPS[group]}
    return [
        name
        for name in FEATURE_SETS[feature_set]
        if not excluded & {name, *_FEATURE_DEPENDENCIES.get(name, ())}
    ]


def with_features(
    reviews: DataFrame,
    wanted: Sequence[str],
    catalog: DataFrame | None = None,
    lexicon: DataFrame | None = None,
    history: HistoryTables | None = None,
) -> DataFrame:
    """Add the requested features that are missing from ``reviews`` and can be computed from the given inputs.

    Only the required joins are planned. Text features are computed first, so the text is not
    carried through the joins unless the caller keeps it. If ``history`` is omitted, it is computed
    from ``reviews``.
    """
    existing = set(reviews.columns)
    missing = [name for name in wanted if name not in existing]
    required = {
        source
        for name in missing
        for source in (name, *_FEATURE_DEPENDENCIES.get(name, ()))
    } - existing

    df = _apply_formulas(reviews, required, row_features.REVIEW_FORMULAS)
    if (
        required & set(SENTIMENT_SCORES)
        and lexicon is not None
        and "review_text" in existing
    ):
        df = with_sentiment(df, lexicon)

    df = _join_lookups(df, reviews, required, catalog, history)
    if required & _CATEGORY_FEATURES and set(categories.CATEGORY_INPUTS) <= set(
        df.columns
    ):
        distributions = categories.category_distributions(
            categories.category_population(reviews, catalog)
        )
        if required & set(categories.MEDIAN_FEATURES):
            df = categories.with_category_median(df, distributions)
        if required & set(categories.RANK_FEATURES):
            df = categories.with_category_ranks(df, distributions)

    df = _apply_formulas(df, required, row_features.JOINED_FORMULAS)
    return df.drop(*(set(df.columns) - existing - set(missing)))


def _apply_formulas(
    df: DataFrame, required: set[str], formulas: Mapping[str, row_features.Formula]
) -> DataFrame:
    existing = set(df.columns)
    selected = [
        name
        for name in formulas
        if name in required and set(_FEATURE_DEPENDENCIES[name]) <= existing
    ]
    return (
        df.withColumns(
            {
                name: formulas[name](*map(col, _FEATURE_DEPENDENCIES[name]))
                for name in selected
            }
        )
        if selected
        else df
    )


def _join_lookups(
    df: DataFrame,
    reviews: DataFrame,
    required: set[str],
    catalog: DataFrame | None,
    history: HistoryTables | None,
) -> DataFrame:
    """Join the catalog and history. The catalog is pre-joined to product history, so ``df`` is joined once per key."""
    catalog_fields = get_missing_catalog_fields(df, catalog, sorted(required))
    entities = [
        entity for entity in ENTITY_KEYS if required & set(FEATURE_GROUPS[entity])
    ]
    history = history or (
        HistoryTables.of(reviews, required) if entities else HistoryTables({}, False)
    )
    skew_sample = sample_for_skew_detection(reviews)
    for entity in (entity for entity in entities if entity in history.tables):
        table = history.tables[entity]
        key = ENTITY_KEYS[entity]
        features = history_features(entity)
        if f"{entity}_helpful_sum" in table.columns:
            features[f"{entity}_helpful_ratio"] = helpful_ratio(
                entity, history.leave_own_out
            )
        if entity == "product" and catalog_fields:
            table = table.join(catalog.select(key, *catalog_fields), key, "left")
        stale_columns = set(table.columns) - {key}
        df = lookup_join(
            df.drop(*stale_columns), table, key, nulls_match=True, probe=skew_sample
        ).withColumns(features)
    return with_catalog(df, catalog, catalog_fields, skew_sample)
