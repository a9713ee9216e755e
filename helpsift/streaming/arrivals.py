"""Helpers for reading file streams and running streaming queries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from helpsift.operators.canonical import EXPORT_SCHEMA, to_canonical_reviews
from helpsift.sources.files import join_path

_POLL_SECONDS = 1


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    Attributes:
        files_per_batch: Maximum files per micro-batch, which limits reprocessing after a restart.
        every: Processing-time trigger interval, such as '1 minute'. If unset, the job
            processes the available files and exits.
    """

    files_per_batch: int = 1_000
    every: str | None = None


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    trigger_config: TriggerConfig,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files arriving in a directory as a streaming DataFrame."""
    return spark.readStream.load(
        input_dir,
        file_format,
        schema,
        maxFilesPerTrigger=trigger_config.files_per_batch,
    )


def read_review_stream(
    spark: SparkSession, input_dir: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream canonical reviews from Parquet files that use the shop's export schema."""
    return to_canonical_reviews(
        read_file_stream(spark, input_dir, EXPORT_SCHEMA, trigger_config)
    )


def run_streams(
    writers: Mapping[str, DataStreamWriter],
    output_dir: str,
    trigger_config: TriggerConfig,
) -> None:
    """Run the named streaming queries until all terminate. If one fails, stop the others and raise its error."""
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for name, writer in writers.items():
            active_queries.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=join_path(output_dir, "_checkpoints", name)
                )
            )
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
