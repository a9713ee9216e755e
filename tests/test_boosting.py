"""Test gradient boosting for efficiency and parity with Spark ML's estimator, using synthetic vectors and reviews."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from helpsift.errors import InputError
from helpsift.models import boosting, histograms, recipes, stopping
from helpsift.models.learners import Boosting, Logistic
from helpsift.models.text_pipeline import fit_text_pipeline
from helpsift.models.training import fit_trees
from helpsift.plans.training import saved_model_ensemble

STUMPS = Boosting(num_leaves=2, rounds=2, min_leaf_rows=5, feature_share=1.0)
SMALL_BOOSTING_CONFIG = Boosting(
    num_leaves=8, learning_rate=0.3, rounds=4, min_leaf_rows=25
)
EARLY_STOPPING_CONFIG = replace(
    SMALL_BOOSTING_CONFIG,
    rounds=6,
    validation_share=0.3,
    early_stopping=True,
    patience=1,
)


@pytest.fixture(autouse=True)
def as_if_many_rows(monkeypatch):
    monkeypatch.setattr("helpsift.models.training.FEW_ROWS", 0)


@pytest.fixture(scope="module")
def vectors(spark):
    """Build dense and sparse vectors with continuous, low-cardinality, mostly zero and constant features."""
    rng = np.random.default_rng(3)
    sparse_features = rng.normal(size=(1500, 6)) * (rng.random((1500, 6)) < 0.15)
    x = np.c_[
        rng.normal(size=1500),
        rng.integers(1, 6, 1500),
        sparse_features,
        np.zeros(1500),
        np.ones(1500),
    ]
    labels = (
        x[:, 0] - 0.4 * x[:, 1] + 3 * x[:, 2] - 3 * x[:, 3] + rng.normal(size=1500)
        > -0.5
    )
    rows = [
        (
            (
                i,
                int(label),
                1.7 if label else 1.0,
                Vectors.sparse(10, np.flatnonzero(row), row[row != 0]),
            )
            if i % 2
            else (i, int(label), 1.7 if label else 1.0, Vectors.dense(row))
        )
        for i, (row, label) in enumerate(zip(x, labels, strict=True))
    ]
    return spark.createDataFrame(
        rows, ["review_id", "is_helpful", "weight", "features"]
    ).localCheckpoint()


@pytest.fixture
def passes(monkeypatch):
    """Record the number of fits in each pass over the data, and fail if Spark ML's dense estimator runs."""
    fits_per_pass = []
    original_grow_level = boosting.Booster._grow_level

    def grow_level_spy(self, fits, *args):
        fits_per_pass.append(len(fits))
        original_grow_level(self, fits, *args)

    monkeypatch.setattr(boosting.Booster, "_grow_level", grow_level_spy)
    monkeypatch.setattr(
        GBTClassifier, "_fit", lambda *_: pytest.fail("the rows were made dense")
    )
    return fits_per_pass


def scores(model, df):
    return [
        row.probability[1] for row in model.transform(df).orderBy("review_id").collect()
    ]


def test_trees_match_spark_ml_without_subsampling(vectors):
    learner = replace(SMALL_BOOSTING_CONFIG, row_share=1.0, feature_share=1.0)
    (actual,), expected = fit_trees(vectors, [learner]), learner.estimator().fit(
        vectors
    )
    assert scores(actual, vectors) == pytest.approx(scores(expected, vectors), abs=1e-6)
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-6
    )


def test_trees_are_independent_of_partitioning_and_checkpointing(vectors, monkeypatch):
    (baseline_model,) = fit_trees(vectors, [SMALL_BOOSTING_CONFIG])
    monkeypatch.setattr(boosting, "TASK_VALUES", 100)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 1)
    (repartitioned_model,) = fit_trees(vectors.repartition(7), [SMALL_BOOSTING_CONFIG])
    assert scores(repartitioned_model, vectors) == pytest.approx(
        scores(baseline_model, vectors), abs=1e-9
    )


def test_early_stopping_grows_each_tree_once_and_evaluates_incrementally(
    vectors, passes
):
    train_df = vectors.filter("review_id >= 400")
    validation_df = vectors.filter("review_id < 400")
    with boosting.boosting(train_df, [EARLY_STOPPING_CONFIG], validation_df) as booster:
        (best_round,), (fit,) = (
            stopping.train_to_completion(booster, validation_df),
            booster.fits,
        )
    assert (
        fit.getNumTrees > 2 * EARLY_STOPPING_CONFIG.patience
        and len(passes) == 3 * fit.getNumTrees + 1
    )
    assert fit.areas == pytest.approx(
        stopping.areas_by_round(booster.model(fit), validation_df), abs=1e-9
    )
    assert best_round == stopping.find_best_round(
        fit.areas, EARLY_STOPPING_CONFIG.patience
    )
    sample_sizes = [nodes[0, 1] for _, nodes in fit.trees]
    assert (
        sample_sizes == pytest.approx([0.8 * 1100] * len(sample_sizes), rel=0.06)
        and len(set(sample_sizes)) > 1
    )


@pytest.mark.parametrize("value", [np.nan, np.inf, -np.inf])
def test_features_must_be_finite(spark, value):
    df = spark.createDataFrame(
        [(1, 1.0, Vectors.dense(1, value))], ["is_helpful", "weight", "features"]
    )
    with pytest.raises(InputError, match="NaN or infinite"):
        fit_trees(df, [SMALL_BOOSTING_CONFIG])


def test_text_pipeline_uses_sparse_training_and_only_spark_ml_stages(awkward, passes):
    reviews_df = awkward.read("reviews").selectExpr(
        "text", "rating", "int(helpful_vote > 0) AS is_helpful"
    )
    pipeline = fit_text_pipeline(
        reviews_df, awkward.read("stop_words"), STUMPS, 20_000, 2
    )
    assert passes == [1, 1] and pipeline.stages[-1].numFeatures == 20_002
    assert all(
        type(stage).__module__.startswith("pyspark.ml") for stage in pipeline.stages
    )


def test_sparse_trained_model_has_same_scores_after_reload(vectors, tmp_path, passes):
    (model,) = fit_trees(vectors, [STUMPS])
    model.save(str(tmp_path / "model"))
    assert scores(type(model).load(str(tmp_path / "model")), vectors) == scores(
        model, vectors
    )


def test_only_predictive_feature_in_wide_vector_gets_all_importance(spark, passes):
    rows = [
        (int(i < 30), 1.0, Vectors.sparse(50_000, {49_000 if i < 30 else i: 1.0}))
        for i in range(300)
    ]
    (model,) = fit_trees(
        spark.createDataFrame(rows, ["is_helpful", "weight", "features"]), [STUMPS]
    )
    assert model.featureImportances[49_000] == 1


def test_wide_vector_storage_scales_with_nonzero_values(spark):
    rows = [
        (i % 2, 1.0, Vectors.sparse(5_000, {i % 50: 1.0, 4_999: 1.0 + i}))
        for i in range(200)
    ]
    with boosting.boosting(
        spark.createDataFrame(rows, ["is_helpful", "weight", "features"]), [STUMPS]
    ) as booster:
        (block,) = booster._blocks.collect()
    assert list(block.dense) == [4_999] and len(block.members) == 200


def test_pseudo_labeled_rows_with_null_ids_are_sampled_independently(vectors):
    df = vectors.selectExpr(
        "bigint(null) AS review_id", "is_helpful", "0.3 AS weight", "features"
    )
    with boosting.boosting(df, [SMALL_BOOSTING_CONFIG]) as booster:
        booster.grow(booster.fits, 1)
    ((_, nodes),) = booster.fits[0].trees
    count, weight = nodes[0, 1:3]
    assert count == pytest.approx(0.8 * 1500, rel=0.06) and weight == pytest.approx(
        0.3 * count
    )


def test_early_stopped_fit_is_excluded_from_later_passes(vectors, passes, monkeypatch):
    auc_histories = [[0.5, 0.4], [0.1, 0.2, 0.3, 0.2]]
    monkeypatch.setattr(
        stopping,
        "areas_by_round",
        lambda fit, _: auc_histories[fit.number][: fit.getNumTrees],
    )
    models = fit_trees(
        vectors, [replace(EARLY_STOPPING_CONFIG, num_leaves=2)] * 2, vectors
    )
    assert [model.getNumTrees for model in models] == [1, 3] and passes == [
        2,
        2,
        2,
        1,
        1,
    ]


def test_concurrent_fits_partition_rows_evenly_across_allocated_cores(
    spark, vectors, monkeypatch
):
    monkeypatch.setattr(boosting, "TASK_VALUES", 100)
    with boosting.boosting(vectors.coalesce(1), [STUMPS], core_share=0.5) as booster:
        block_sizes = booster._blocks.map(lambda block: len(block.key)).collect()
    num_tasks = spark.sparkContext.defaultParallelism // 2
    assert block_sizes == pytest.approx([1500 / num_tasks] * num_tasks, rel=0.1)


def test_training_stops_when_patience_is_exhausted(vectors, monkeypatch):
    auc_histories = [[0.5, *[0.4] * 11], [0.1, 0.2, 0.3, *[0.4] * 9]]
    monkeypatch.setattr(
        stopping,
        "areas_by_round",
        lambda fit, _: auc_histories[fit.number][: fit.getNumTrees],
    )
    learner = replace(EARLY_STOPPING_CONFIG, num_leaves=2, rounds=12, patience=3)
    with boosting.boosting(vectors, [learner] * 2, vectors) as booster:
        assert stopping.train_to_completion(booster, vectors) == [1, 4]
    assert [fit.getNumTrees for fit in booster.fits] == [4, 7]


def test_split_on_sparse_feature_does_not_densify_column(vectors, monkeypatch):
    with boosting.boosting(vectors, [STUMPS]) as booster:
        (block,), bins = booster._blocks.collect(), booster._bins
    column = histograms._column(block.members, block.starts, bins, 2, 1500)
    monkeypatch.setattr(
        histograms, "_column", lambda *_: pytest.fail("a rare feature was made dense")
    )
    assert bins.first[2] < bins.zero[2] < bins.first[3] - 1
    for split_bin in range(column.max()):
        nodes = histograms._assign_nodes(
            block, bins, [[(1, 0, 15)], [(3, 2, split_bin)]]
        )
        assert list(nodes) == list(
            np.where(block.dense[0] > 15, 6 + (column > split_bin), 4)
        )


def test_histogram_sums_are_exact_for_any_weights_and_read_only_requested_rows(vectors):
    df = vectors.selectExpr(
        "review_id", "is_helpful", "1 + review_id % 7 / 4 AS weight", "features"
    )
    with boosting.boosting(df, [STUMPS]) as booster:
        (block,), bins = booster._blocks.collect(), booster._bins
    row_mask = block.dense[0] > 25
    # Fill `strips` with out-of-range indices for unrequested rows, so reading any of them would fail.
    corrupted_block = block._replace(
        strips=np.where(row_mask[block.owners, None], block.strips, np.int32(1 << 30))
    )
    request = histograms.HistogramRequest(
        [[(1, 0, 25)]], [3], factor=1, offset=0, limit=0xFFFFFFFF
    )
    actual = histograms.compute_histograms([corrupted_block], bins, {0: request}, [])[
        "sums", 0
    ][:, 0]

    row_stats = (
        np.array([np.ones(1500), block.weight, block.weight * block.sign]) * row_mask
    )
    assert list(actual[:, -1]) == list(row_stats.sum(axis=1))
    for bin_index in range(bins.first[2], bins.first[8]):
        row_indices = block.members[
            block.starts[bin_index] : block.starts[bin_index + 1]
        ]
        assert list(actual[:, bin_index]) == list(row_stats[:, row_indices].sum(axis=1))


def test_rows_in_mounted_directory_are_not_serialized_on_every_pass(
    vectors, monkeypatch
):
    def train_and_inspect():
        with boosting.boosting(vectors, [SMALL_BOOSTING_CONFIG]) as booster:
            booster.grow(booster.fits, 2)
            ((size, file),) = booster._blocks.map(
                lambda block: (len(cloudpickle.dumps(block)), block.file)
            ).collect()
        return size, file, [nodes.tolist() for _, nodes in booster.fits[0].trees]

    mapped_size, (path, *_), mapped_trees = train_and_inspect()
    monkeypatch.setattr(boosting, "mounted_folder", lambda *_: None)
    unmapped_size, unmapped_file, unmapped_trees = train_and_inspect()
    assert mapped_size < unmapped_size / 2 and mapped_trees == unmapped_trees
    assert unmapped_file is None and not Path(path).parent.exists()


def test_ensemble_computes_training_features_once_for_both_models(
    spark, awkward, monkeypatch
):
    row_counts = []
    original_with_features = recipes.with_features

    def with_features_spy(reviews, *args):
        row_counts.append(reviews.count())
        return original_with_features(reviews, *args)

    monkeypatch.setattr(recipes, "with_features", with_features_spy)
    monkeypatch.setattr("helpsift.plans.training.Boosting", lambda: STUMPS)
    monkeypatch.setattr(
        "helpsift.plans.training.Logistic", lambda: Logistic(iterations=2)
    )
    assert saved_model_ensemble(spark, awkward.folder).count() == 150
    assert row_counts.count(awkward.reviews().count()) == 1


def test_large_partitions_are_cached_to_avoid_reapplying_trees(vectors, monkeypatch):
    def train_and_inspect():
        with boosting.boosting(vectors, [SMALL_BOOSTING_CONFIG]) as booster:
            cached = [
                booster.grow(booster.fits, 1) or booster._blocks.is_cached
                for _ in range(3)
            ]
        return cached, [nodes.tolist() for _, nodes in booster.fits[0].trees]

    cached, trees = train_and_inspect()
    monkeypatch.setattr(boosting, "REPLAYED_ROWS", 1500)
    assert cached == [False] * 3 and train_and_inspect() == ([True] * 3, trees)
