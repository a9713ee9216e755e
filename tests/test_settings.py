"""Tests that invalid settings are rejected with a descriptive error message."""

import pytest

from helpsift.errors import InputError
from helpsift.models.assembly import assemble_numeric_features
from helpsift.models.encoding import FeatureEncoder
from helpsift.models.learners import Boosting
from helpsift.models.recipes import TEXT_RECIPE
from helpsift.operators.splits import sample_of_size, with_folds, with_split


@pytest.mark.parametrize(
    ("call", "problem"),
    [
        (lambda df: Boosting(num_leaves=1), "two leaves"),
        (lambda df: Boosting(early_stopping=True), "validation share"),
        (lambda df: Boosting(patience=0), "patience"),
        (lambda df: sample_of_size(df, -1), "size"),
        (lambda df: with_split(df, share=1.5), "between 0 and 1"),
        (lambda df: with_folds(df, folds=1), "two folds"),
        (
            lambda df: assemble_numeric_features(df, ["id"], on_null="guess"),
            "null policy",
        ),
        (
            lambda df: FeatureEncoder.fit(df, TEXT_RECIPE.available_in(df)),
            "none of the model's features",
        ),
    ],
)
def test_rejects_invalid_settings(spark, call, problem):
    with pytest.raises(InputError, match=problem):
        call(spark.range(1))
