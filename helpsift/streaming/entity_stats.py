"""Incrementally update user and product helpfulness statistics from a stream of labelled reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from helpsift.functions.numbers import safe_divide
from helpsift.operators.history import ENTITY_KEYS, Entity, count_labels_by_entity
from helpsift.sources.records import records_to_dataframe
from helpsift.streaming.arrivals import TriggerConfig, read_review_stream, run_streams
from helpsift.streaming.counters import read_counts, upsert_counts


def track_entity_stats(
    spark: SparkSession, inbox: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Upsert review counts and helpful sums per user and per product for each batch, without reprocessing history.

    The output directory can be used for both statistics paths of build-metadata-features in test mode.
    """
    reviews = read_review_stream(spark, inbox, pace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_counts(
            count_labels_by_entity(batch_df), ["entity", "entity_id"], output, batch_id
        )

    run_streams(
        {"entity_stats": reviews.writeStream.foreachBatch(process_batch)}, output, pace
    )
    counts = read_counts(spark, output)
    if counts is None:
        counts = records_to_dataframe(spark, [], count_labels_by_entity(reviews).schema)
    return counts.withColumn(
        "helpful_ratio", safe_divide("helpful_sum", "review_count")
    )


def read_streamed_history(
    spark: SparkSession, path: str, entity: Entity
) -> DataFrame | None:
    """Read an entity type's label counts in the ``build_history_table`` schema, or None if no batch is committed."""
    counts = read_counts(spark, path)
    if counts is None:
        return None
    entity_counts = counts.filter(col("entity") == entity).select(
        "entity_id", "review_count", "helpful_sum"
    )
    return entity_counts.toDF(
        ENTITY_KEYS[entity], f"{entity}_labelled_count", f"{entity}_helpful_sum"
    )
