"""Streaming ingestion of raw review lines into the canonical table."""

from __future__ import annotations

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from helpsift.operators.parsing import (
    LINES_SCHEMA,
    PARSED_REVIEW_COLUMNS,
    parse_review_lines,
)
from helpsift.sources.files import join_path, exists
from helpsift.sources.readers import assign_line_numbers, with_file_location
from helpsift.sources.records import records_to_dataframe
from helpsift.sources.scratch import scratch_scope
from helpsift.sources.sinks import MONTH_COLUMNS
from helpsift.streaming.arrivals import TriggerConfig, read_file_stream, run_streams


def ingest_reviews(
    spark: SparkSession,
    inbox: str,
    output: str,
    file_format: Literal["parquet", "text"] = "parquet",
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest each review line exactly once into the ``reviews`` table, routing malformed lines to ``quarantine``.

    Args:
        file_format: 'parquet' for files with ``line_no`` and ``line`` columns, or 'text' for plain JSON Lines.
            Text lines are numbered from 1 per file, and the file path and line number form the ``review_id``.
    """
    table = join_path(output, "reviews")
    quarantine = join_path(output, "quarantine")
    if file_format == "parquet":
        lines = with_file_location(read_file_stream(spark, inbox, LINES_SCHEMA, pace))
        reviews, malformed_lines = _split_valid_and_malformed(lines, ["line_no"])
        # The file sink's commit log hides partial output from interrupted batches.
        writers = {
            "reviews": reviews.writeStream.format("parquet")
            .partitionBy(*MONTH_COLUMNS)
            .option("path", table),
            "quarantine": malformed_lines.writeStream.format("parquet").option(
                "path", quarantine
            ),
        }
    else:
        lines = with_file_location(
            read_file_stream(spark, inbox, "line string", pace, "text")
        )
        reviews, _ = _parse_with_file_keys(
            lines.withColumn("line_no", lit(None).cast("bigint"))
        )
        writers = {
            "lines": lines.writeStream.foreachBatch(
                partial(_add_text_batch, table, quarantine)
            )
        }
    run_streams(writers, output, pace)
    if not exists(spark, table):
        return records_to_dataframe(spark, [], reviews.schema)
    return spark.read.schema(reviews.schema).parquet(table).select(*reviews.columns)


def _add_text_batch(
    table: str, quarantine: str, batch: DataFrame, batch_id: int
) -> None:
    """Number, parse and write whole files. Each batch overwrites its own partitions, so replays are idempotent."""
    with scratch_scope(batch.sparkSession):
        reviews, malformed_lines = _parse_with_file_keys(
            assign_line_numbers(batch, per_file=True)
        )
        for df, path, partition_columns in (
            (reviews, table, MONTH_COLUMNS),
            (malformed_lines, quarantine, ()),
        ):
            writer = df.withColumn("batch", lit(batch_id)).write.partitionBy(
                *partition_columns, "batch"
            )
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(path)


def _parse_with_file_keys(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _split_valid_and_malformed(
        lines.withColumn("review_id", concat_ws(":", "_file", "line_no")),
        ["review_id", "line_no"],
    )


def _split_valid_and_malformed(
    lines: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return parsed reviews and malformed lines. Neither is shuffled, since a live batch mostly covers one month."""
    parsed_df = parse_review_lines(
        lines.select(*keys, "line", col("_file").alias("source_file"))
    )
    reviews = parsed_df.filter("is_parsed").select(*keys, *PARSED_REVIEW_COLUMNS)
    return reviews, parsed_df.filter(~col("is_parsed")).select(
        *keys, "line", "source_file"
    )
