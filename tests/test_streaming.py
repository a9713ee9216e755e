"""Test that streaming jobs match batch results across micro-batch sizes, restarts and replays."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from helpsift.errors import InputError
from helpsift.models.learners import Logistic
from helpsift.models.linear import LinearModel
from helpsift.models.model import HelpfulnessModel
from helpsift.models.recipes import ACTIVITY_RECIPE, LookupTables
from helpsift.operators import dictionary
from helpsift.plans import features, sql
from helpsift.sources.scratch import get_checkpoint_dir
from helpsift.streaming import counters, entity_stats, ingest, monitor, scoring
from helpsift.streaming.arrivals import TriggerConfig
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows
from tests.support import frame, read_json, table

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes some of a table's three parts to the input directory and returns its path."""
    tables = made_up.generate_edge_case_tables()

    def write_parts(table_name, *parts):
        for part in parts:
            # Files must appear atomically, so write with an underscore prefix that Spark ignores, then rename.
            staging_path = tmp_path / "inbox" / f"_{part}.parquet"
            made_up.write_rows(
                staging_path, tables[table_name][part::3], made_up.SCHEMAS[table_name]
            )
            staging_path.rename(staging_path.with_name(f"{part}.parquet"))
        return str(tmp_path / "inbox")

    return write_parts


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def stop_after_first_write(module, writer_name, run_job):
    """Fail a job after its first batch is written but before it is committed, so the next run replays it."""
    original_write = getattr(module, writer_name)

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(module, writer_name, write_then_fail)
        run_job()


def test_ingest_writes_each_line_exactly_once(
    spark, awkward, deliver, output, tmp_path
):
    ingest.ingest_reviews(spark, deliver("review_lines", 2), output)
    # Delete the commit log to force a replay, simulating a failure just before the batch commits.
    for commit_file in list((tmp_path / "out" / "_checkpoints").glob("*/commits/*")):
        commit_file.unlink()
    reviews_df = ingest.ingest_reviews(
        spark, deliver("review_lines", 0, 1), output, pace=ONE_FILE_PER_BATCH
    )
    valid_reviews_sql = (
        f"SELECT * EXCLUDE (line, j) FROM {sql.PARSED_REVIEWS} WHERE j IS NOT NULL"
    )
    assert_matches_sql(reviews_df, valid_reviews_sql, awkward.folder)
    quarantine_df = spark.read.parquet(f"{output}/quarantine").select("line_no", "line")
    assert_matches_sql(
        quarantine_df,
        f"SELECT line_no, line FROM {sql.PARSED_REVIEWS} WHERE j IS NULL",
        awkward.folder,
    )
    assert (tmp_path / "out" / "reviews" / "year=2023" / "month=1").is_dir()


def test_text_ingest_assigns_line_numbers_and_is_idempotent(spark, output, tmp_path):
    input_dir = tmp_path / "inbox"
    review_line = '{"asin": "A", "helpful_vote": "3"}\n'
    input_dir.mkdir()
    # The second line is intentionally truncated JSON.
    (input_dir / "monday.jsonl").write_text(review_line + '{"asin": \n' + review_line)
    stop_after_first_write(
        ingest,
        "_add_text_batch",
        lambda: ingest.ingest_reviews(spark, str(input_dir), output, "text"),
    )
    (input_dir / "tuesday.jsonl").write_text(review_line)
    reviews = ingest.ingest_reviews(spark, str(input_dir), output, "text").collect()
    assert sorted(
        (Path(row.review_id).name, row.line_no, row.asin, row.is_helpful)
        for row in reviews
    ) == [
        ("monday.jsonl:1", 1, "A", 1),
        ("monday.jsonl:3", 3, "A", 1),
        ("tuesday.jsonl:1", 1, "A", 1),
    ]
    (malformed_row,) = spark.read.parquet(f"{output}/quarantine").collect()
    assert malformed_row.line_no == 2 and malformed_row.source_file.endswith(
        "monday.jsonl"
    )


def test_large_counter_table_compacts_periodically_and_keeps_exact_counts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(counters, "is_small", lambda df: False)
    monkeypatch.setattr(counters, "BATCHES_PER_REWRITE", 2)
    for batch_id in [0, 1, 1, 2, 3, 2, 4, 5]:
        batch_df = frame(
            spark, "key string, n bigint", [(None, 1), (f"only in {batch_id}", 1)]
        )
        counters.upsert_counts(batch_df, ["key"], str(tmp_path), batch_id)
    counts = dict(counters.read_counts(spark, str(tmp_path)).collect())
    assert counts == {None: 6, **{f"only in {batch_id}": 1 for batch_id in range(6)}}
    assert len(list(tmp_path.glob("[ab]/*/"))) == 4


def test_upsert_counts_raises_when_previous_batch_marker_is_missing(spark, tmp_path):
    batch_df = frame(spark, "key string, n bigint", [("k", 1)])
    for batch_id in range(2):
        counters.upsert_counts(batch_df, ["key"], str(tmp_path), batch_id)
    max(tmp_path.glob("_batches/*/*.json")).unlink()
    with pytest.raises(InputError, match="marker of batch 1"):
        counters.upsert_counts(batch_df, ["key"], str(tmp_path), 2)
    counters.upsert_counts(batch_df, ["key"], str(tmp_path), 1)
    assert counters.read_counts(spark, str(tmp_path)).collect() == [("k", 2)]


def test_scoring_with_large_vocabulary_leaves_no_temp_tables(
    spark, awkward, deliver, output, monkeypatch
):
    def list_temp_tables():
        return set(
            Path(get_checkpoint_dir(spark).removeprefix("file:")).rglob("token-lists-*")
        )

    monkeypatch.setattr(dictionary, "MAX_INLINE_WORDS", 1)
    tables_before = list_temp_tables()
    scored_df = scoring.score_arrivals(
        spark, deliver("test_reviews", 0), awkward.path("model_weights"), output
    )
    assert scored_df.count() == 50
    assert list_temp_tables() == tables_before


def test_replayed_batch_does_not_duplicate_scores(spark, awkward, deliver, output):
    def run_scoring(input_dir):
        return scoring.score_arrivals(
            spark,
            input_dir,
            awkward.path("model_weights"),
            output,
            pace=ONE_FILE_PER_BATCH,
        )

    stop_after_first_write(
        scoring, "write_table", lambda: run_scoring(deliver("test_reviews", 0, 1))
    )
    streamed_df = run_scoring(deliver("test_reviews", 2))
    batch_df = LinearModel(awkward.read("model_weights")).score(
        awkward.reviews("test_reviews")
    )
    assert_same_rows(
        streamed_df.collect(), batch_df.select(*streamed_df.columns).collect()
    )


def test_fitted_model_streaming_scores_match_batch_scores(
    spark, awkward, deliver, output, tmp_path
):
    model = HelpfulnessModel.fit(
        awkward.reviews(),
        ACTIVITY_RECIPE,
        LookupTables(awkward.catalog()),
        Logistic(iterations=3),
    )
    model.save(spark, str(tmp_path / "model"))
    input_dir = deliver("test_reviews", 0, 1, 2)
    catalog_path = awkward.path("products")
    streamed_df = scoring.score_arrivals(
        spark,
        input_dir,
        str(tmp_path / "model"),
        output,
        catalog_path,
        TriggerConfig(files_per_batch=2),
    )
    batch_df = model.score(
        awkward.reviews("test_reviews"), awkward.catalog(), ["review_id", "product_id"]
    )
    assert_same_rows(
        streamed_df.collect(), batch_df.select(*streamed_df.columns).collect()
    )


def test_processing_time_trigger_picks_up_new_files(spark, awkward, deliver, output):
    def wait_for_review_count(expected_count):
        deadline = time.monotonic() + 120
        while (
            table(monitor.read_missing_rates(spark, output)).review_count.sum()
            != expected_count
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    args = (
        spark,
        deliver("reviews", 0),
        awkward.path("products"),
        output,
        TriggerConfig(every="200 milliseconds"),
    )
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(monitor.monitor_missing_rates, *args)
        try:
            wait_for_review_count(120)
            deliver("reviews", 1)
            wait_for_review_count(240)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert table(future.result()).review_count.sum() == 240


def test_monitor_updates_after_each_batch_and_counts_late_reviews(
    spark, awkward, deliver, output
):
    def run_monitor(input_dir):
        return monitor.monitor_missing_rates(
            spark, input_dir, awkward.path("products"), output, ONE_FILE_PER_BATCH
        )

    stop_after_first_write(
        monitor, "upsert_counts", lambda: run_monitor(deliver("reviews", 0, 1))
    )
    assert table(monitor.read_missing_rates(spark, output)).review_count.sum() == 120
    rates_pdf = table(run_monitor(deliver("reviews", 2)), "review_month")
    counts_pdf = table(
        monitor.monthly_missing_counts(awkward.reviews(), awkward.catalog()),
        "review_month",
    )
    assert {"1969-12", "unknown"} < set(
        rates_pdf.index
    ) and rates_pdf.review_count.sum() == 360
    assert read_json(Path(output) / "rates.json")[
        "months"
    ] == rates_pdf.reset_index().to_dict("records")
    for metric in monitor.GAPS:
        assert (
            rates_pdf[f"{metric}_rate"] == counts_pdf[metric] / counts_pdf.review_count
        ).all()


def test_empty_input_directory_returns_empty_results(spark, awkward, tmp_path):
    (tmp_path / "inbox").mkdir()
    input_dir = str(tmp_path / "inbox")
    output_dirs = (str(tmp_path / name) for name in "abcd")
    results = [
        ingest.ingest_reviews(spark, input_dir, next(output_dirs)),
        entity_stats.track_entity_stats(spark, input_dir, next(output_dirs)),
        scoring.score_arrivals(
            spark, input_dir, awkward.path("model_weights"), next(output_dirs)
        ),
        monitor.monitor_missing_rates(
            spark, input_dir, awkward.path("products"), next(output_dirs)
        ),
    ]
    assert [df.count() for df in results] == [0] * 4
