"""Test feature sets and feature tables, with a focus on preventing label leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from helpsift.errors import InputError
from helpsift.operators.canonical import with_catalog
from helpsift.operators.feature_sets import FEATURE_SETS, feature_names, with_features
from helpsift.plans import sql
from helpsift.plans.features import insight_feature_job
from tests.compare import assert_same_rows, connect
from tests.support import frame, table


def test_feature_sets_are_nested_and_groups_can_be_excluded():
    assert [len(set(names)) for names in FEATURE_SETS.values()] == [3, 7, 15, 23, 37]
    remaining = feature_names("full", without=["user", "temporal"])
    assert not [
        name for name in remaining if name.startswith("user_") or name == "quarter"
    ]
    assert {"rating_x_length", "product_helpful_ratio"} <= set(remaining)
    with pytest.raises(InputError, match="feature set"):
        feature_names("v9")


def test_leave_one_out_ratios_match_hand_computed_values(spark):
    rows = [
        ("u1", "p1", 1),
        ("u1", "p2", 1),
        ("u2", "p1", 0),
        ("u2", "p3", 1),
        ("u3", "p1", 0),
        ("u1", "p1", None),
    ]
    schema = "review_id int, user_id string, product_id string, is_helpful int, star_rating double"
    reviews_df = frame(
        spark, schema, [(review_id, *row, None) for review_id, row in enumerate(rows)]
    )
    columns = ["user_helpful_ratio", "product_helpful_ratio", "user_avg_rating"]
    actual = table(with_features(reviews_df, columns), "review_id")
    assert list(actual.user_helpful_ratio) == [1, 1, 1, 0, 0, 1]
    assert list(actual.product_helpful_ratio) == pytest.approx(
        [0, 0, 0.5, 0, 0.5, 1 / 3]
    )
    assert set(actual.user_avg_rating) == {3}


def test_review_features_are_independent_of_own_label(awkward):
    def compute_first_review_features(label):
        label_col = when(col("review_id") == 1, label).otherwise(col("is_helpful"))
        reviews_df = awkward.reviews().withColumn("is_helpful", label_col)
        columns = feature_names("full", without=["category"])
        return (
            with_features(reviews_df, columns, awkward.catalog())
            .filter("review_id = 1")
            .select(*columns)
            .first()
        )

    assert compute_first_review_features(0) == compute_first_review_features(1)


def test_features_are_unchanged_when_catalog_is_already_joined(awkward):
    columns = ["review_id", *feature_names("full")]
    expected_df = with_features(awkward.reviews(), columns, awkward.catalog())
    prejoined_df = with_features(
        with_catalog(awkward.reviews(), awkward.catalog()), columns
    )
    assert_same_rows(
        prejoined_df.select(*columns).collect(), expected_df.select(*columns).collect()
    )
