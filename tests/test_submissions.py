"""Tests for validating, cleaning and summarising submission files. The invalid files are synthetic."""

import math

import pytest

from helpsift.errors import CheckFailed, InputError
from helpsift.jobs import scoring
from helpsift.jobs import submissions as jobs
from tests.support import frame, read_csv, read_json, write_parquet, table

DUPLICATE_IDS_CSV = (
    "review_id,probability_helpful\nb,0.25\na,\nb,0.75\n b,1.5\na,0.5\nb,0.5\n"
)


@pytest.fixture
def file_with(tmp_path):
    def write_input_csv(content):
        (tmp_path / "in.csv").write_text(content)
        return str(tmp_path / "in.csv")

    return write_input_csv


@pytest.mark.parametrize(
    ("strategy", "rows"),
    [
        ("first", [["b", "0.25"], ["a", ""], [" b", "1.5"]]),
        ("last", [[" b", "1.5"], ["a", "0.5"], ["b", "0.5"]]),
        ("average", [["b", "0.5"], ["a", "0.5"], [" b", "1.5"]]),
    ],
)
def test_deduplication_preserves_order_and_warns_of_remaining_errors(
    spark, tmp_path, file_with, caplog, strategy, rows
):
    jobs.clean_submission(
        spark, file_with(DUPLICATE_IDS_CSV), str(tmp_path / "clean.csv"), strategy
    )
    assert read_csv(tmp_path / "clean.csv") == [
        ["review_id", "probability_helpful"],
        *rows,
    ]
    report = read_json(tmp_path / "clean_report.json")
    assert (report["strategy"], report["passed"], report["final_count"]) == (
        strategy,
        False,
        3,
    )
    assert report["duplicates"]["duplicate_rows"] == 3 and "above_one" in caplog.text


def test_in_place_cleaning_is_idempotent(spark, tmp_path, file_with):
    path = file_with(DUPLICATE_IDS_CSV)
    jobs.clean_submission(spark, path, path, single_file=True)
    first_output = (tmp_path / "in.csv").read_text()
    jobs.clean_submission(spark, path, path, single_file=True)
    assert (tmp_path / "in.csv").read_text() == first_output


def test_validation_error_lists_all_failed_checks(spark, file_with):
    with pytest.raises(CheckFailed, match="null_probability, above_one, repeated_id"):
        jobs.check_submission(spark, file_with(DUPLICATE_IDS_CSV))
    assert table(
        jobs.check_submission(spark, file_with("review_id,probability_helpful\n7,1\n"))
    ).passed.all()


@pytest.mark.parametrize(
    "content",
    [
        "probability_helpful,review_id\n0.5,a\n",
        "review_id,probability_helpful,note\na,0.5,x\n",
        "review_id,probability_helpful\na,likely\n",
    ],
)
def test_schema_mismatch_fails_validation(spark, file_with, content):
    with pytest.raises(CheckFailed, match="layout"):
        jobs.check_submission(spark, file_with(content))


def test_class_label_submission_can_be_summarised_but_not_cleaned(
    spark, tmp_path, file_with
):
    submission_path = file_with("review_id,predicted_helpful\na,1\nb,0\nb,0\nc,0\n")
    jobs.summarise_submission(spark, submission_path, str(tmp_path))
    stats = read_json(tmp_path / "statistics.json")
    assert (stats["mean_score"], stats["q75"], stats["duplicates"]) == (0.25, 0.25, 1)
    with pytest.raises(InputError, match="probability_helpful"):
        jobs.clean_submission(spark, submission_path, str(tmp_path / "clean.csv"))
    with pytest.raises(InputError, match="predicted_helpful"):
        jobs.summarise_submission(
            spark, file_with("review_id,score\na,1\n"), str(tmp_path)
        )


def test_class_label_submission_with_null_id_fails_validation(spark, awkward, tmp_path):
    reviews_df = frame(
        spark,
        "review_id bigint, text string, rating double",
        [(1, None, None), (None, "good", 5.0)],
    )
    args = (
        write_parquet(reviews_df, tmp_path / "in"),
        awkward.path("model_weights"),
        str(tmp_path / "out.csv"),
    )
    with pytest.raises(CheckFailed, match="'null_ids': 1"):
        scoring.classify_with_weights(spark, *args)
