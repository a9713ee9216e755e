"""Monitor incoming reviews for missing text, ratings and catalog data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from helpsift.functions.dates import utc_month_label
from helpsift.functions.numbers import safe_divide, total
from helpsift.operators.canonical import count_reviews_by_product
from helpsift.sources.files import join_path
from helpsift.sources.readers import read_catalog
from helpsift.sources.records import records_to_dataframe, as_records, write_record
from helpsift.streaming.arrivals import TriggerConfig, read_review_stream, run_streams
from helpsift.streaming.counters import read_counts, upsert_counts

GAPS = ("unmatched", "text_null", "rating_null", "price_null", "category_null")

_COUNTS_SCHEMA = "review_month string, review_count bigint, " + ", ".join(
    f"{metric} bigint" for metric in GAPS
)


def monitor_missing_rates(
    spark: SparkSession,
    inbox: str,
    catalog: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track the monthly rates of reviews missing a catalog match, text, rating, price or category.

    Reviews are counted in their event-time month, no matter how late they arrive. After each batch,
    the cumulative rates are written to ``rates.json`` in the output directory.
    """
    products = read_catalog(spark, catalog)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_counts(
            monthly_missing_counts(batch_df, products),
            ["review_month"],
            output,
            batch_id,
        )
        monthly_rates = sorted(
            as_records(read_missing_rates(spark, output)),
            key=lambda record: record["review_month"],
        )
        write_record(
            spark,
            join_path(output, "rates.json"),
            {"batch_id": batch_id, "months": monthly_rates},
        )

    run_streams(
        {
            "monitor": read_review_stream(spark, inbox, pace).writeStream.foreachBatch(
                process_batch
            )
        },
        output,
        pace,
    )
    return read_missing_rates(spark, output)


def read_missing_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read missing-value rates as of the latest committed batch. Can be called while the monitor is running."""
    counts = read_counts(spark, path)
    if counts is None:
        counts = records_to_dataframe(spark, [], _COUNTS_SCHEMA)
    rates = (
        safe_divide(metric, "review_count").alias(f"{metric}_rate") for metric in GAPS
    )
    return counts.select("review_month", "review_count", *rates)


def monthly_missing_counts(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count reviews per month, in total and for each missing-value metric in ``GAPS``."""
    product_counts = count_reviews_by_product(
        reviews,
        catalog.select("product_id", "price", "category", lit(True).alias("is_listed")),
        coalesce(utc_month_label(col("ts")), lit("unknown")).alias("review_month"),
        col("review_text").isNull().alias("text_null"),
        col("star_rating").isNull().alias("rating_null"),
    )
    column_by_metric = {
        "unmatched": "is_listed",
        "price_null": "price",
        "category_null": "category",
    }
    flagged_df = product_counts.withColumns(
        {metric: col(column).isNull() for metric, column in column_by_metric.items()}
    )
    missing_counts = (
        total(when(col(metric), col("review_count"))).alias(metric) for metric in GAPS
    )
    return flagged_df.groupBy("review_month").agg(
        total("review_count").alias("review_count"), *missing_counts
    )
