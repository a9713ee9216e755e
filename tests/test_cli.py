"""Test the command-line interface."""

import pytest

from helpsift import cli
from helpsift.models.learners import Boosting
from helpsift.plans import all_plans


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a CLI command with the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_command_has_help_and_all_plans_are_listed(capsys):
    parser = cli.build_parser()
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__.replace("_", "-"), "--help"])
    stdout = capsys.readouterr().out
    assert all(f"  {name}\n" in stdout for name in all_plans())


def test_parses_options_into_typed_arguments_and_configs():
    command = "train-production-model --train a --test b --output c --rounds 7 --no-early-stopping --sample-size 5"
    options = cli.build_parser().parse_args(command.split())
    arguments = cli.build_job_arguments(options.job, vars(options))
    assert (arguments["train"], arguments["catalog"], arguments["sample_size"]) == (
        "a",
        None,
        5,
    )
    assert arguments["learner"] == Boosting(
        50, 0.05, rounds=7, min_leaf_rows=50, validation_share=0.1
    )


def test_run_plan_prints_and_writes_result(spark, awkward, run, tmp_path, capsys):
    assert (
        run(
            "run-plan",
            "--name",
            "score_bands",
            "--data",
            awkward.folder,
            "--result",
            tmp_path,
        )
        == 0
    )
    assert (
        "Medium-High" in capsys.readouterr().out
        and spark.read.parquet(str(tmp_path)).count() == 6
    )


def test_run_plan_writes_artifacts_to_output_directory(spark, awkward, run, tmp_path):
    assert (
        run(
            "run-plan",
            "--name",
            "submission_statistics",
            "--data",
            awkward.folder,
            "--output",
            tmp_path,
        )
        == 0
    )
    assert len(list(tmp_path.rglob("statistics.json"))) == 1 and not awkward.output(
        "next"
    ).startswith(str(tmp_path))


def test_sampling_and_fold_assignment_can_be_chained(spark, awkward, run, tmp_path):
    assert (
        run(
            "sample-reviews",
            "--reviews",
            awkward.path("reviews"),
            "--output",
            tmp_path / "few",
            "--size",
            50,
        )
        == 0
    )
    assert (
        run(
            "assign-folds",
            "--reviews",
            tmp_path / "few",
            "--output",
            tmp_path / "folds",
            "--folds",
            5,
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "folds")).select("fold").distinct().count()
        == 5
    )


def test_exit_codes_distinguish_failed_checks_from_invalid_input(
    awkward, run, tmp_path, capsys
):
    assert (
        run("check-submission", "--submission", awkward.path("submission_rows"))
        == cli.EXIT_CHECK_FAILED
    )
    assert (
        run("explore-reviews", "--reviews", tmp_path / "absent.parquet")
        == cli.EXIT_BAD_INPUT
    )
    assert (
        run("run-plan", "--name", "unknown", "--data", tmp_path) == cli.EXIT_BAD_INPUT
    )
    assert "failed checks" in capsys.readouterr().err
