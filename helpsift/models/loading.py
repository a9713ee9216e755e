"""Detect the type of a saved model and load it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer, classification
from pyspark.sql import DataFrame, SparkSession

from helpsift.errors import InputError
from helpsift.models.assembly import check_feature_count, get_vector_size
from helpsift.models.model import FEATURE_SPEC_FILE, RECORD_FILE, HelpfulnessModel
from helpsift.models.stacking import STACK_FILE, StackedModel
from helpsift.models.training import with_predictions
from helpsift.operators.canonical import with_catalog, with_export_names
from helpsift.operators.columns import require_columns
from helpsift.operators.scores import PREDICTION, PROBABILITY
from helpsift.sources.files import join_path, exists
from helpsift.sources.records import Record, read_record


@dataclass(frozen=True)
class PlainSparkModel:
    """An externally saved Spark ML pipeline or classifier that reads canonical or export columns by name."""

    stages: Sequence[Transformer]
    record: Record

    def score(
        self,
        reviews: DataFrame,
        catalog: DataFrame | None = None,
        keep: Sequence[str] = ("review_id",),
        force: bool = False,
    ) -> DataFrame:
        """Score reviews, filling null text with empty strings and null numbers with 0."""
        *feature_stages, classifier = self.stages
        df = with_export_names(with_catalog(reviews, catalog))
        input_cols = [name for name in df.columns if name not in keep]
        encoded = PipelineModel(feature_stages).transform(
            df.fillna(0, input_cols).fillna("", input_cols)
        )
        features_col = classifier.getFeaturesCol()
        require_columns(encoded, [*keep, features_col], "scoring")
        expected_count = self.record.get("feature_count", classifier.numFeatures)
        check_feature_count(
            get_vector_size(encoded, features_col), expected_count, force
        )
        return with_predictions(encoded.select(*keep, features_col), classifier).select(
            *keep, PROBABILITY, PREDICTION
        )


def is_model_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains a saved Spark ML object or a stacked ensemble."""
    return exists(spark, join_path(path, "metadata")) or exists(
        spark, join_path(path, STACK_FILE)
    )


def load_model(
    spark: SparkSession, path: str
) -> HelpfulnessModel | StackedModel | PlainSparkModel:
    """Load a model saved by a training job, a Spark ML classifier, or a pipeline that ends in a classifier."""
    if exists(spark, join_path(path, STACK_FILE)):
        return StackedModel.load(spark, path)
    if exists(spark, join_path(path, FEATURE_SPEC_FILE)) or not is_model_path(
        spark, path
    ):
        return HelpfulnessModel.load(spark, path)
    class_name = (
        spark.read.schema("class string")
        .json(join_path(path, "metadata"))
        .first()[0]
        .rpartition(".")[2]
    )
    if class_name != PipelineModel.__name__ and not hasattr(classification, class_name):
        raise InputError(f"{path} holds a {class_name}, which is no classifier")
    model = getattr(classification, class_name, PipelineModel).load(path)
    stages = model.stages if isinstance(model, PipelineModel) else [model]
    return PlainSparkModel(
        stages, read_record(spark, join_path(path, RECORD_FILE)) or {}
    )
