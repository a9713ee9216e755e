"""Standard data directory layout: one Parquet file or directory, ``<name>.parquet``, per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from helpsift.operators.canonical import (
    EXPORT_SCHEMA,
    to_canonical_catalog,
    to_canonical_reviews,
)
from helpsift.operators.parsing import LINES_SCHEMA
from helpsift.operators.sizing import spread
from helpsift.sources.files import join_path
from helpsift.sources.scratch import new_scratch_path

# Spark config key for the directory where plans write their models, files and reports.
OUTPUT_CONFIG_KEY = "spark.helpsift.plans.output"

SCHEMAS = {
    "reviews": EXPORT_SCHEMA,
    "test_reviews": EXPORT_SCHEMA,
    "products": (
        "parent_asin string, title string, subtitle string, main_category string, store string, price string, "
        "average_rating double, rating_number int, "
        "categories array<string>, features array<string>, description array<string>"
    ),
    "review_lines": LINES_SCHEMA,
    "product_lines": LINES_SCHEMA,
    # Export from another shop; the schema is inferred on read.
    "shop_reviews": None,
    "model_scores": "review_id bigint, model_name string, probability double",
    "model_outputs": "review_id bigint, probability array<double>, raw_prediction array<double>",
    "model_weights": "feature string, weight double",
    "submission_rows": "line_no bigint, review_id string, probability_helpful double",
    "sentiment_lexicon": "word string, valence decimal(2,1)",
    "stop_words": "word string",
}


@dataclass(frozen=True)
class Tables:
    """Paths and readers for the tables in a data directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return join_path(self.folder, f"{name}.parquet")

    def paths(self, *names: str) -> list[str]:
        """Return the paths of the given tables."""
        return [self.path(name) for name in names]

    def read(self, name: str) -> DataFrame:
        """Read a table as stored, using its declared schema if it has one."""
        reader = self.spark.read
        return (reader.schema(SCHEMAS[name]) if SCHEMAS[name] else reader).parquet(
            self.path(name)
        )

    def reviews(self, name: str = "reviews") -> DataFrame:
        """Read the training or test reviews with canonical columns."""
        return to_canonical_reviews(self.read(name))

    def texts(self, name: str = "reviews") -> DataFrame:
        """Read the same data as ``reviews``, partitioned for expensive per-row text processing."""
        return to_canonical_reviews(spread(self.read(name)))

    def catalog(self) -> DataFrame:
        """Read the product catalog with canonical columns."""
        return to_canonical_catalog(self.read("products"))

    def lexicon(self) -> DataFrame:
        """Read the sentiment lexicon."""
        return self.read("sentiment_lexicon")

    def output(self, name: str) -> str:
        """Return the path for ``name`` under the ``OUTPUT_CONFIG_KEY`` directory, or a new scratch path if unset."""
        return join_path(
            self.spark.conf.get(OUTPUT_CONFIG_KEY, None)
            or new_scratch_path(self.spark, "output"),
            name,
        )
