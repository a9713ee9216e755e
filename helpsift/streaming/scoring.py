"""Streaming inference for incoming reviews."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from helpsift.models.linear import LinearModel
from helpsift.models.loading import is_model_path, load_model
from helpsift.operators.scores import PROBABILITY
from helpsift.sources.files import join_path, exists
from helpsift.sources.readers import read_catalog
from helpsift.sources.records import records_to_dataframe
from helpsift.sources.scratch import scratch_scope
from helpsift.sources.sinks import write_table
from helpsift.streaming.arrivals import TriggerConfig, read_review_stream, run_streams

_KEYS = ("review_id", "product_id")
_SCHEMA = f"review_id bigint, product_id string, {PROBABILITY} double"


def score_arrivals(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    catalog: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write each incoming review's helpfulness probability exactly once to the ``scores`` table.

    Each batch overwrites its own partition, so replaying it after a restart is idempotent.

    Args:
        model: Path to a table of linear weights or to a model directory saved by a training job.
    """
    score_fn = _build_scorer(spark, model, catalog)
    scores_path = join_path(output, "scores")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_table(
                score_fn(batch_df).select(*_KEYS, PROBABILITY),
                join_path(scores_path, f"batch={batch_id}"),
            )

    run_streams(
        {
            "scores": read_review_stream(spark, inbox, pace).writeStream.foreachBatch(
                process_batch
            )
        },
        output,
        pace,
    )
    if not exists(spark, scores_path):
        return records_to_dataframe(spark, [], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(scores_path).drop("batch")


def _build_scorer(
    spark: SparkSession, model: str, catalog: str | None
) -> Callable[[DataFrame], DataFrame]:
    if not is_model_path(spark, model):
        return LinearModel(spark.read.parquet(model)).score
    fitted_model = load_model(spark, model)
    products = read_catalog(spark, catalog)
    return lambda reviews: fitted_model.score(reviews, products, _KEYS)
