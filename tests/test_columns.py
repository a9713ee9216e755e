"""Test column resolution for unknown schemas and column selection for feature vectors."""

import math

import pytest

from helpsift.errors import InputError
from helpsift.operators.columns import (
    COLUMN_SPECS,
    drop_leaky_columns,
    normalize_export,
    resolve_canonical_columns,
    get_numeric_feature_columns,
)
from tests.support import frame, records


def vectors(df):
    return [row.features.toArray().tolist() for row in df.orderBy("id").collect()]


def test_first_candidate_column_takes_precedence_even_when_null(spark):
    export_df = frame(
        spark, "reviewerID string, overall int, rating double", [("R", None, 4.0)]
    )
    assert records(resolve_canonical_columns(export_df).select(*COLUMN_SPECS)) == [
        {
            "review_id": "R",
            "review_text": "",
            "user_id": "R",
            "product_id": None,
            "star_rating": None,
            "price": None,
        }
    ]


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark, caplog):
    export_df = frame(
        spark,
        "body string, stars int",
        [("same", 1)] * 20 + [("other", None), (None, None)],
    )
    baseline, repartitioned = (
        sorted(resolve_canonical_columns(df).collect(), key=str)
        for df in (export_df, export_df.repartition(5))
    )
    assert baseline == repartitioned and len({row.review_id for row in baseline}) == 22
    assert "id column" in caplog.text


def test_normalize_export_preserves_product_id_and_parses_price(spark):
    export_df = frame(
        spark,
        "review_id int, asin string, parent_asin string, price string",
        [(1, "V", "P", "$1,200")],
    )
    (row,) = records(normalize_export(export_df))
    assert (row["review_id"], row["product_id"], row["price"]) == (
        1,
        "P",
        1200.0,
    ) and "review_text" not in row


def test_features_exclude_id_text_label_and_leaky_columns(spark):
    schema = "id int, Shop_ID int, TextLength int, is_helpful int, total_votes int, note string, `a.b` float, stars int"
    export_df = frame(spark, schema, [])
    assert get_numeric_feature_columns(export_df) == ["a.b", "stars"]
    assert "total_votes" not in drop_leaky_columns(export_df).columns
    with pytest.raises(InputError, match="usable numeric"):
        get_numeric_feature_columns(export_df.select("id", "note", "total_votes"))
