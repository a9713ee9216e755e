"""Tests for readers, writers, run records and scratch storage."""

import gzip
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from helpsift.errors import InputError
from helpsift.session import session_settings
from helpsift.sources import files, readers, scratch, sinks
from helpsift.sources import records as record_files
from tests.support import frame, read_csv, read_json


def test_lines_are_numbered_in_file_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 50 else "" for number in range(1, 901)]
    (tmp_path / "a.jsonl").write_text("\n".join(lines[:100]) + "\n")
    (tmp_path / "b.jsonl.gz").write_bytes(
        gzip.compress(("\n".join(lines[100:300]) + "\n").encode())
    )
    (tmp_path / "c.jsonl").write_text("\n".join(lines[300:]) + "\n")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        numbered = (
            readers.read_raw(spark, str(tmp_path)).select("line_no", "line").collect()
        )
    assert sorted(map(tuple, numbered)) == list(enumerate(lines, start=1))


@pytest.mark.parametrize("read", [readers.read_raw, readers.read_submission])
def test_line_numbers_are_stable_when_scan_parallelism_changes(spark, tmp_path, read):
    header = "line\n" if read is readers.read_submission else ""
    (tmp_path / "rows.txt").write_text(
        header + "".join(f"{number}\n" for number in range(1, 5_001))
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.minPartitionNum": "4",
        },
    ):
        numbered = read(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.minPartitionNum", "3")
        assert (
            numbered.filter(col("line_no") == col("line").cast("int")).count() == 5_000
        )


def test_large_gzip_file_is_parsed_across_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(readers, "spread", lambda df: df)
    monkeypatch.setattr(readers, "LINES_PER_STORED_FILE", 100)
    (tmp_path / "all.jsonl.gz").write_bytes(gzip.compress(b"{}\n" * 1_600))
    assert (
        readers.read_raw(spark, str(tmp_path))
        .select(spark_partition_id())
        .distinct()
        .count()
        >= 4
    )


def test_missing_path_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="no data"):
        readers.read_reviews(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("can_concatenate", [True, False])
def test_single_file_csv_round_trips_in_order_and_leaves_no_temp_files(
    spark, tmp_path, monkeypatch, can_concatenate
):
    monkeypatch.setattr(
        files, "_can_concatenate", lambda file_system, path: can_concatenate
    )
    rows = list(
        enumerate([" padded ", 'say "hi", twice', "back\\slash", "é", None] * 60)
    )
    path = tmp_path / "out.csv"
    path.write_text("an earlier run")
    written = sinks.write_csv(
        frame(spark, "n int, text string", rows).repartitionByRange(12, "n"), str(path)
    )
    assert read_csv(path) == [
        ["n", "text"],
        *([str(number), text or ""] for number, text in rows),
    ]
    assert list(map(tuple, written.collect())) == rows
    assert list(tmp_path.iterdir()) == [path]


def test_write_csv_keeps_header_when_empty_and_supports_part_files(spark, tmp_path):
    sinks.write_csv(spark.range(0), str(tmp_path / "none.csv"))
    assert read_csv(tmp_path / "none.csv") == [["id"]]
    assert (
        sinks.write_csv(
            spark.range(0, 30, 1, 3), str(tmp_path / "parts"), single_file=False
        ).count()
        == 30
    )
    assert len(list((tmp_path / "parts").glob("part-*.csv"))) == 3


def test_write_modes(spark, tmp_path):
    path, df = str(tmp_path / "table"), spark.range(5)
    row_counts = [
        sinks.write_table(df, path, mode).count()
        for mode in ("error", "append", "ignore", "overwrite")
    ]
    assert row_counts == [5, 10, 10, 5]
    with pytest.raises(AnalysisException, match="already exists"):
        sinks.write_table(df, path, "error")
    with pytest.raises(InputError, match="write mode"):
        sinks.write_table(df, path, "merge")


def test_write_by_month_overwrites_all_existing_partitions(spark, tmp_path):
    schema = "year int, month int, n int"
    path = tmp_path / "table"
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        sinks.write_by_month(frame(spark, schema, [(2019, 1, 1)]), str(path))
        rewritten = sinks.write_by_month(
            frame(spark, schema, [(2020, 2, 2), (None, None, 3)]), str(path)
        )
    assert set(map(tuple, rewritten.collect())) == {(2020, 2, 2), (None, None, 3)}
    assert (path / "year=2020" / "month=2").is_dir() and not (
        path / "year=2019"
    ).exists()


def test_skewed_month_of_large_table_is_written_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "is_small", lambda df: False)
    month = when(col("id") % 3 == 0, 1).otherwise(col("id") % 11 + 2)
    df = (
        spark.range(0, 60_000, 1, 12)
        .select(xxhash64("id"), lit(2020), month)
        .toDF("noise", "year", "month")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "60k"}
    ):
        assert sinks.write_by_month(df, str(tmp_path)).count() == 60_000
    assert len(list(tmp_path.glob("year=2020/month=1/*.parquet"))) >= 4


def test_checkpoint_dir_is_required_except_in_local_mode():
    def make_mock_session(master):
        context = Mock(master=master, **{"getCheckpointDir.return_value": None})
        return Mock(conf={}, sparkContext=context)

    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_mock_session("yarn"))
    scratch.get_checkpoint_dir(local_session := make_mock_session("local[2]"))
    local_session.sparkContext.setCheckpointDir.assert_called_once()


def test_temporary_table_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    with scratch.temporary_table(spark.range(0, 3, 1, 1)) as temp_df:
        (file_path,) = (
            Path(uri.removeprefix("file://")) for uri in temp_df.inputFiles()
        )
        assert (
            file_path.is_relative_to(checkpoint_dir)
            and temp_df.agg(F.sum("id")).first()[0] == 3
        )
    assert not file_path.parent.exists()


def test_failure_is_recorded_and_marked_resolved_on_success(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), record_files.recording_failure(
        spark, str(tmp_path), step="dividing"
    ):
        raise ZeroDivisionError("by zero")
    record = read_json(tmp_path / "error.json")
    assert (record["error"], record["message"], record["step"]) == (
        "ZeroDivisionError",
        "by zero",
        "dividing",
    )
    with record_files.recording_failure(spark, str(tmp_path)):
        assert "resolved_at" not in record
    assert "resolved_at" in read_json(tmp_path / "error.json")


def test_report_over_row_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(record_files, "MAX_REPORT_ROWS", 3)
    with pytest.raises(InputError, match="store it as a table"):
        record_files.as_records(spark.range(4))
