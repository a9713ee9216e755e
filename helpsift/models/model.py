"""A fitted model with everything needed to score raw reviews, and its persistence.

The model directory is a Spark ML ``PipelineModel``: term weighting, vector assembly and classifier. It also
holds the feature spec, the word lookup tables and history tables used in training, and ``record.json``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from helpsift.errors import InputError
from helpsift.functions.names import get_existing_columns
from helpsift.models.assembly import FEATURES, check_feature_count
from helpsift.models.encoding import FeatureEncoder
from helpsift.models.learners import Learner
from helpsift.models.recipes import (
    GIVEN_VECTOR,
    LookupTables,
    FeatureSpec,
    prepare_features,
)
from helpsift.models.stopping import rounds_run
from helpsift.models.training import (
    TrainingSet,
    measure,
    training_set,
    with_predictions,
)
from helpsift.operators.canonical import LABEL
from helpsift.operators.columns import CANONICAL_NAMES, require_columns
from helpsift.operators.scores import PREDICTION, PROBABILITY
from helpsift.operators.weights import Weighting
from helpsift.session import map_concurrently
from helpsift.sources.files import join_path, exists
from helpsift.sources.records import Record, read_record, write_record
from helpsift.sources.scratch import temporary_table
from helpsift.sources.sinks import write_table

RECORD_FILE = "record.json"
FEATURE_SPEC_FILE = "recipe.json"


@dataclass(frozen=True)
class HelpfulnessModel:
    """A fitted encoder and classifier, their word lookup tables, and the training metadata in ``record``."""

    encoder: FeatureEncoder
    classifier: Transformer
    words: LookupTables = LookupTables()
    record: Record = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        spec: FeatureSpec,
        lookups: LookupTables,
        learner: Learner,
        weighting: Weighting = "balanced",
    ) -> HelpfulnessModel:
        """Fit a model on labelled canonical reviews."""
        with temporary_table(
            prepare_features(reviews, spec, lookups), "prepared"
        ) as prepared:
            return cls.fit_prepared(prepared, spec, lookups, learner, weighting)

    @classmethod
    def fit_prepared(
        cls,
        prepared: DataFrame,
        spec: FeatureSpec,
        lookups: LookupTables,
        learner: Learner,
        weighting: Weighting = "balanced",
    ) -> HelpfulnessModel:
        """Fit a model on reviews already prepared with the given feature spec and lookup tables."""
        with training_set(prepared, spec, learner, weighting) as dataset:
            return cls.fit_encoded(dataset, lookups, learner)

    @classmethod
    def fit_encoded(
        cls, dataset: TrainingSet, lookups: LookupTables, learner: Learner
    ) -> HelpfulnessModel:
        """Fit a model on a training set, and evaluate it on the validation split if the learner uses one."""
        classifier = dataset.fit(learner)
        metadata = {
            **asdict(CANONICAL_NAMES),
            **dataset.description(),
            "settings": asdict(learner),
        }
        if isinstance(classifier, GBTClassificationModel):
            metadata |= {
                "rounds_used": classifier.getNumTrees,
                "rounds_run": rounds_run(classifier.getNumTrees, learner),
            }
        if learner.validation_share:
            metadata["validation"] = measure(
                with_predictions(dataset.side("validation"), classifier)
            )
        return cls(
            dataset.encoder, classifier, replace(lookups, catalog=None), metadata
        )

    def noting(self, **entries: object) -> HelpfulnessModel:
        """Return a copy of the model with the entries added to its training metadata."""
        return replace(self, record=self.record | entries)

    def score(
        self,
        reviews: DataFrame,
        catalog: DataFrame | None = None,
        keep: Sequence[str] = ("review_id",),
        force: bool = False,
    ) -> DataFrame:
        """Score canonical reviews. Fails if their feature count differs from the model's, unless ``force`` is set."""
        return self._classified(self.encode(reviews, catalog, keep, force), keep)

    def score_prepared(
        self,
        prepared: DataFrame,
        keep: Sequence[str] = ("review_id",),
        force: bool = False,
    ) -> DataFrame:
        """Return the ``keep`` columns, the label if present, ``probability_helpful`` and ``predicted_helpful``."""
        return self._classified(self._encode_prepared(prepared, keep, force), keep)

    def encode(
        self,
        reviews: DataFrame,
        catalog: DataFrame | None,
        keep: Sequence[str],
        force: bool,
    ) -> DataFrame:
        """Prepare canonical reviews and encode them into the classifier's ``features`` vector."""
        prepared = prepare_features(
            reviews, self.encoder.recipe, replace(self.words, catalog=catalog), keep
        )
        return self._encode_prepared(prepared, keep, force)

    def _classified(self, encoded: DataFrame, keep: Sequence[str]) -> DataFrame:
        scored = with_predictions(encoded, self.classifier)
        return scored.select(
            *get_existing_columns(scored, [*keep, LABEL]), PROBABILITY, PREDICTION
        )

    def _encode_prepared(
        self, prepared: DataFrame, keep: Sequence[str], force: bool
    ) -> DataFrame:
        spec = self.encoder.recipe
        require_columns(prepared, keep, "scoring")
        if spec.given_length and GIVEN_VECTOR not in prepared.columns:
            raise InputError(
                f"the model was fitted on a feature table; the input has no column {FEATURES!r}"
            )
        expected_count = self.record.get("feature_count", spec.feature_count)
        check_feature_count(
            spec.available_in(prepared).feature_count, expected_count, force
        )
        return self.encoder.encode(prepared)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one. The feature spec is written last as a completion marker."""
        PipelineModel([*self.encoder.stages, self.classifier]).write().overwrite().save(
            path
        )
        history = {
            f"{entity}_history": table for entity, table in self.encoder.history.items()
        }
        tables = {
            "lexicon": self.words.lexicon,
            "stop_words": self.words.stop_words,
            **history,
        }
        table_names = [name for name, table in tables.items() if table is not None]
        map_concurrently(
            spark,
            lambda name: write_table(tables[name], join_path(path, name)),
            table_names,
        )
        write_record(
            spark,
            join_path(path, RECORD_FILE),
            self.record | {"saved_at": datetime.now(UTC).isoformat()},
        )
        write_record(
            spark, join_path(path, FEATURE_SPEC_FILE), asdict(self.encoder.recipe)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HelpfulnessModel:
        """Load a model from a directory written by ``save``."""
        spec_dict = read_record(spark, join_path(path, FEATURE_SPEC_FILE))
        if spec_dict is None:
            raise InputError(
                f"there is no model at {path}, or it was not saved to the end"
            )
        spec = FeatureSpec(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in spec_dict.items()
            }
        )

        def read_if_exists(name: str) -> DataFrame | None:
            return (
                spark.read.parquet(join_path(path, name))
                if exists(spark, join_path(path, name))
                else None
            )

        *stages, classifier = PipelineModel.load(path).stages
        encoder = FeatureEncoder(
            spec,
            {entity: read_if_exists(f"{entity}_history") for entity in spec.activity},
            stages,
        )
        lookups = LookupTables(
            lexicon=read_if_exists("lexicon"), stop_words=read_if_exists("stop_words")
        )
        return cls(
            encoder,
            classifier,
            lookups,
            read_record(spark, join_path(path, RECORD_FILE)) or {},
        )
