"""Tests for the outputs and reports of the loading and profiling jobs."""

import pytest
from pyspark.sql.functions import substring_index

from helpsift.errors import CheckFailed
from helpsift.jobs import profiling
from helpsift.plans import analysis, loading, sql
from tests.compare import assert_matches_sql, connect
from tests.support import frame, read_csv, read_json, write_parquet, table


def test_null_profiling_supports_arbitrary_schemas(spark, tmp_path):
    source = write_parquet(
        frame(spark, "`a.b` int, tags array<int>", [(None, []), (None, [1]), (1, [])]),
        tmp_path / "in",
    )
    profile = table(
        profiling.profile_nulls(spark, source, str(tmp_path / "nulls.csv")),
        "column_name",
    )
    assert profile.null_level.to_dict() == {"*": "some", "a.b": "high", "tags": "none"}
    assert [row[:3] for row in read_csv(tmp_path / "nulls.csv")] == [
        ["column_name", "data_type", "null_count"],
        ["a.b", "int", "2"],
        ["tags", "array<int>", "0"],
    ]


def test_quality_check_skips_missing_columns_and_warns_or_raises_on_failure(
    spark, tmp_path, caplog
):
    train = write_parquet(
        frame(spark, "asin string, other int", [("A", None), ("A", 1)]),
        tmp_path / "train",
    )
    test = write_parquet(frame(spark, "other int", [(None,)]), tmp_path / "test")
    checks = profiling.check_quality(spark, train, test).select(
        "side", "check_name", "passed"
    )
    assert set(map(tuple, checks.collect())) == {
        ("train", "null_asin", True),
        ("train", "repeated_asin", False),
    }
    assert "repeated_asin" in caplog.text
    with pytest.raises(CheckFailed, match="repeated_asin"):
        profiling.check_quality(spark, train, test, stop_on_failure=True)


def test_drift_detection_warns_on_schema_changes(spark, tmp_path, caplog):
    train = write_parquet(
        frame(spark, "a int, b int, gone int", [(1, 1, 1), (None, 1, 1)]),
        tmp_path / "train",
    )
    test = write_parquet(
        frame(spark, "a int, b string, new int", [(None, "x", 1)]), tmp_path / "test"
    )
    assert table(
        profiling.detect_drift(spark, train, test), "column_name"
    ).rate_change.to_dict() == {"a": 0.5, "b": 0}
    assert [record.args["column_name"] for record in caplog.records] == [
        "b",
        "gone",
        "new",
    ]


def test_class_distributions_have_exact_moments_and_approximate_quartiles(
    spark, awkward
):
    actual = table(
        analysis.feature_distribution_by_class(spark, awkward.folder),
        "feature",
        "is_helpful",
    )
    rows = (
        connect(awkward.folder)
        .execute(f"SELECT *, rating AS star_rating FROM {sql.joined()}")
        .df()
    )
    assert len(actual) == 14
    for feature in ("star_rating", "review_length", "price"):
        for label, values in rows.dropna(subset=feature).groupby("is_helpful")[feature]:
            row = actual.loc[feature, label]
            count = len(values)
            expected_stats = values.agg(["count", "mean", "std", "min", "max"])
            assert list(row["value_count":"max_value"]) == pytest.approx(
                list(expected_stats)
            )
            for name, quantile in {"q25": 0.25, "median": 0.5, "q75": 0.75}.items():
                assert (
                    (values < row[name]).sum()
                    <= quantile * count
                    <= (values <= row[name]).sum() + 1
                )
            assert row.mean_ratio == pytest.approx(
                actual.mean_value[feature, 0] / actual.mean_value[feature, 1]
            )


def test_feature_report_matches_individual_analyses(spark, awkward, tmp_path):
    lookup_paths = awkward.paths("products", "sentiment_lexicon")
    profiling.analyse_features(
        spark, awkward.path("reviews"), str(tmp_path / "report.json"), *lookup_paths
    )
    report = read_json(tmp_path / "report.json")
    assert (
        report["totals"][0]["review_count"] == 360
        and len(report["distributions"]) == 22
    )
    assert {entry["dimension"] for entry in report["segments"]} >= {
        "price",
        "length",
        "compound",
    }
    metrics = analysis.feature_analysis_report(spark, awkward.folder)
    correlations = metrics.filter("metric = 'correlation'").select(
        substring_index("subject", "=", -1), "value"
    )
    expected_sql = (
        f"SELECT feature, correlation FROM ({analysis.FEATURE_LABEL_CORRELATION_SQL})"
    )
    assert_matches_sql(
        correlations.toDF("feature", "correlation"), expected_sql, awkward.folder
    )
