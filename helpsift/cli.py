"""Command-line interface: one subcommand per job, with options and help generated from its signature and docstring."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import re
import sys
from collections.abc import Callable, Mapping, Sequence
from types import NoneType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from helpsift.errors import CheckFailed, HelpsiftError, InputError
from helpsift.jobs import (
    ensembles,
    etl,
    evaluation,
    features,
    full_run,
    labelling,
    production,
    profiling,
    scoring,
    splitting,
    submissions,
    text,
    training,
)
from helpsift.plans import all_plans
from helpsift.plans.tables import OUTPUT_CONFIG_KEY
from helpsift.session import build_session, local_session, session_settings
from helpsift.sources.sinks import write_table
from helpsift.streaming.entity_stats import track_entity_stats
from helpsift.streaming.ingest import ingest_reviews
from helpsift.streaming.monitor import monitor_missing_rates
from helpsift.streaming.scoring import score_arrivals

Job = Callable[..., DataFrame | None]

EXIT_CHECK_FAILED = 1
EXIT_BAD_INPUT = 2


def run_plan(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a predefined plan on a data directory in the standard layout.

    Args:
        name: The plan to run. Available plans are listed below.
        data: The directory containing the input tables.
        output: A directory for the models, files and reports that the plan produces.
    """
    plans = all_plans()
    if name not in plans:
        raise InputError(
            f"there is no plan {name!r}; 'helpsift run-plan --help' lists them"
        )
    with session_settings(spark, {OUTPUT_CONFIG_KEY: output} if output else {}):
        return plans[name](spark, data)


JOBS: tuple[Job, ...] = (
    full_run.run_end_to_end,
    etl.load_reviews,
    etl.load_reviews_plain,
    etl.parse_catalog,
    etl.fill_catalog_gaps,
    profiling.profile_json_fields,
    profiling.profile_nulls,
    profiling.check_quality,
    profiling.detect_drift,
    text.detect_text_drift,
    profiling.explore_reviews,
    profiling.analyse_features,
    splitting.split_reviews,
    splitting.sample_reviews,
    splitting.assign_folds,
    text.add_text_features,
    text.add_sentiment_features,
    text.add_first_features,
    text.learn_term_weights,
    text.weigh_terms,
    features.build_metadata_features,
    features.store_statistics,
    features.build_feature_table,
    features.add_insight_features,
    features.assemble_vectors,
    labelling.label_by_heuristic,
    labelling.label_by_clustering,
    training.train_baseline,
    training.train_logistic,
    training.train_trees,
    training.train_production_model,
    training.train_with_pseudo_labels,
    training.tune_logistic,
    training.tune_trees,
    production.run_production_training,
    production.train_on_export,
    production.train_text_pipeline,
    ensembles.train_stack,
    evaluation.measure_baselines,
    evaluation.evaluate_scores,
    evaluation.evaluate_ensemble,
    evaluation.trace_pr_curves,
    evaluation.compare_feature_sets,
    scoring.predict,
    scoring.classify,
    ensembles.blend_saved_models,
    scoring.explain_scores,
    scoring.export_weights,
    scoring.score_with_weights,
    scoring.classify_with_weights,
    submissions.check_submission,
    submissions.clean_submission,
    submissions.summarise_submission,
    ingest_reviews,
    track_entity_stats,
    score_arrivals,
    monitor_missing_rates,
    run_plan,
)

# Help text for parameters shared across jobs, so that each docstring need not repeat it.
SHARED_HELP = {
    "reviews": "The reviews: a Parquet table or, where the job takes canonical reviews, raw JSON lines too.",
    "train": "The training reviews.",
    "test": "The test reviews.",
    "table": "Any Parquet table.",
    "catalog": "The product catalogue, as Parquet or as raw JSON lines.",
    "lexicon": "A Parquet table of word and valence.",
    "stop_words": "A Parquet table of word. By default, Spark's English list is used.",
    "scores": "A Parquet table of review_id, model_name and probability, or a training job's predictions.",
    "labels": "The scored reviews with their votes.",
    "submission": "A CSV file with a header.",
    "inbox": "The folder in which the files arrive.",
    "output": "The folder to write to.",
    "user_stats": "The folder of the statistics per user.",
    "product_stats": "The folder of the statistics per product.",
    "mode": "What to do if the output is already there.",
    "text_column": "The column that holds the text. By default, the usual names are tried.",
    "vote_threshold": "A review is helpful if it has more votes than this.",
    "seed": "Fixes the random draw.",
    "folds": "The number of cross-validation folds.",
    "parallelism": "How many fits run at the same time.",
    "buckets": "The number of hash buckets for TF-IDF.",
    "min_doc_freq": "Terms in fewer reviews than this get no weight.",
    "id_column": "The column that identifies a review, if it has none of the usual names.",
    "force": "Go on even if the input has another number of features than expected.",
    "single_file": "Join the CSV into one file instead of leaving a folder of ordered parts; slow if very large.",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parent_parser = argparse.ArgumentParser(add_help=False)
    group = parent_parser.add_argument_group("general options")
    group.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="Run on this machine, tuned for small data.",
    )
    group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="How many rows of the result to print.",
    )
    group.add_argument(
        "--result",
        metavar="FOLDER",
        help="Also store the whole result here as Parquet.",
    )

    parser = argparse.ArgumentParser(
        prog="helpsift", description="Find the reviews that readers will call helpful."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        description = inspect.getdoc(job).partition("\nArgs:")[0]
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            parents=[parent_parser],
            help=_get_docstring_summary(job),
            description=description,
            epilog=_format_plan_list() if job is run_plan else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job, _get_parameter_defaults(job))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for a failed data check, 2 for invalid input."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("helpsift").setLevel(logging.INFO)
    spark = local_session(options.local) if options.local else build_session()
    try:
        result_df = options.job(
            spark, **build_job_arguments(options.job, vars(options))
        )
        if result_df is not None and options.result:
            result_df = write_table(result_df, options.result)
        if result_df is not None and options.show:
            result_df.show(options.show, truncate=40)
    except (HelpsiftError, AnalysisException) as error:
        print(f"helpsift: {str(error).splitlines()[0]}", file=sys.stderr)
        return EXIT_CHECK_FAILED if isinstance(error, CheckFailed) else EXIT_BAD_INPUT
    return 0


def build_job_arguments(job: Job, options: Mapping[str, Any]) -> dict[str, Any]:
    """Build a job's keyword arguments from the parsed options, reconstructing any settings dataclasses."""

    def resolve_argument(name: str, default: Any) -> Any:
        if dataclasses.is_dataclass(default):
            return dataclasses.replace(
                default,
                **{field: options[field] for field in dataclasses.asdict(default)},
            )
        return options[name]

    return {
        name: resolve_argument(name, default)
        for name, default in _get_parameter_defaults(job).items()
    }


def _get_parameter_defaults(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter.default
        for name, parameter in parameters.items()
        if name != "spark"
    }


def _add_options(
    parser: argparse.ArgumentParser,
    job_or_class: Job | type,
    defaults: Mapping[str, Any],
) -> None:
    """Add one option per parameter, flattening settings dataclasses into one option per field."""
    hints = get_type_hints(job_or_class)
    help_texts = SHARED_HELP | _parse_docstring_params(job_or_class)
    for name, default in defaults.items():
        if dataclasses.is_dataclass(default):
            _add_options(parser, type(default), dataclasses.asdict(default))
            continue
        required = default is inspect.Parameter.empty
        help_suffix = (
            "" if required or default in (None, ()) else " Default: %(default)s."
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=None if required else default,
            help=help_texts[name] + help_suffix,
            **_get_argparse_type_kwargs(hints[name]),
        )


def _get_argparse_type_kwargs(hint: Any) -> dict[str, Any]:
    if get_origin(hint) is Literal:
        return {"choices": get_args(hint)}
    if get_origin(hint) is Sequence:
        return {"nargs": "+", **_get_argparse_type_kwargs(get_args(hint)[0])}
    if NoneType in get_args(hint):
        return _get_argparse_type_kwargs(get_args(hint)[0])
    return (
        {"action": argparse.BooleanOptionalAction} if hint is bool else {"type": hint}
    )


def _parse_docstring_params(job_or_class: Job | type) -> dict[str, str]:
    """Parse the 'Args' or 'Attributes' entries of a docstring, including those of any base classes."""
    objects = job_or_class.__mro__ if isinstance(job_or_class, type) else [job_or_class]
    entries = re.findall(
        r"^ {4}(\w+): (.*(?:\n {8}.*)*)",
        "\n".join(map(inspect.getdoc, objects)),
        re.MULTILINE,
    )
    return {name: " ".join(entry.split()) for name, entry in entries}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _format_plan_list() -> str:
    return "plans:\n" + "\n".join(
        f"  {name}\n      {_get_docstring_summary(plan)}"
        for name, plan in sorted(all_plans().items())
    )
