"""Command-line interface: ``inclina JOB INPUT OUTPUT [options]``.

A job's options are the keyword-only parameters of its function. Its result is written to the table
``results/JOB`` in the output directory, unless the job writes that result itself.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from types import ModuleType

from pyspark.sql import DataFrame

import inclina
from inclina.models.recipes import Recipe
from inclina.plans import (
    evaluation,
    event_log,
    exploration,
    features,
    ingestion,
    live,
    preparation,
    score_history,
    scoring,
    selection,
    text,
)
from inclina.session import get_session
from inclina.sources.store import Output

Job = Callable[..., DataFrame]

WRITE_JOBS: tuple[Job, ...] = (
    scoring.propensity_scores,
    scoring.propensity_scores_from_files,
    scoring.any_width_scores,
    scoring.selected_input_scores,
    scoring.baseline_scores,
    scoring.score_users,
    features.train_feature_table,
    features.test_feature_table,
    features.baseline_feature_table,
    features.bucketed_feature_table,
    features.profile_crosses,
    ingestion.ingest_event_log,
    ingestion.ingest_profiles,
    ingestion.ingest_labels,
    ingestion.feature_table_from_files,
    ingestion.profile_upsert,
    event_log.sorted_event_log,
    exploration.baseline_correlation_matrix,
    selection.cross_pruning,
    selection.cross_pruning_from_matrix,
    selection.prune_matrix_file,
    selection.prune_stored_matrix,
    selection.pruned_cross_table,
    preparation.named_indicator_table,
    score_history.export_score_files,
    score_history.latest_scores_upsert,
    live.log_features_refresh,
    live.stream_log_ingest,
    live.stream_user_activity,
    live.stream_hourly_activity,
    live.stream_gap_stats,
    live.stream_feature_table,
    live.stream_scores,
)
QUERY_JOBS: tuple[Job, ...] = (
    scoring.train_model,
    scoring.early_stopped_scores,
    scoring.categorical_boosted_scores,
    scoring.factorization_machine_scores,
    scoring.resumed_boosting,
    scoring.saved_model_scoring,
    evaluation.offline_validation,
    evaluation.grid_search_report,
    evaluation.boosting_round_curve,
    evaluation.input_importance,
    evaluation.model_comparison,
    evaluation.feature_set_comparison,
    features.design_matrix,
    features.baseline_products,
    features.interaction_table,
    features.stacked_population,
    ingestion.infer_file_schemas,
    event_log.user_log_features,
    event_log.approx_distinct_labels,
    event_log.enriched_events,
    event_log.next_event_gaps,
    event_log.level_counts,
    event_log.top_suffix_frequency,
    event_log.time_bucket_counts,
    event_log.log_value_domains,
    event_log.user_lookup,
    exploration.input_audit,
    exploration.train_test_drift,
    exploration.class_preview,
    exploration.class_profiles,
    exploration.approx_class_quartiles,
    exploration.categorical_columns,
    exploration.approx_column_cardinality,
    exploration.baseline_label_correlation,
    exploration.feature_correlation_matrix,
    exploration.bucketed_feature_correlation,
    selection.product_screening,
    selection.weak_feature_removal,
    preparation.one_hot_profiles,
    preparation.standardized_profiles,
    preparation.encoded_profile_matrix,
    preparation.sparse_record_vectors,
    preparation.holdout_split,
    preparation.stratified_folds,
    preparation.minority_neighbours,
    preparation.approx_minority_neighbours,
    preparation.balanced_population,
    score_history.roc_points,
    score_history.run_auc,
    score_history.approx_run_auc,
    text.tagged_sentences,
)


def build_parser(package: ModuleType, jobs: Sequence[Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=package.__name__, description=package.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in sorted(jobs, key=lambda job: job.__name__):
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        _, source_param, *other_params = inspect.signature(job).parameters.values()
        command.add_argument("source", metavar=source_param.name.upper())
        command.add_argument("output_dir", metavar="OUTPUT_DIR")
        for parameter in other_params:
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter)
        if job is scoring.propensity_scores:
            command.add_argument(
                "--validate",
                dest="job",
                action="store_const",
                const=evaluation.offline_validation,
                help="estimate quality on five folds instead, and write no score file",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    run(build_parser(inclina, WRITE_JOBS + QUERY_JOBS).parse_args(argv))


def run(args: argparse.Namespace) -> None:
    """Run the job selected in ``args``, as parsed by a parser from :func:`build_parser`."""
    options = vars(args)
    job, source, output_dir = (
        options.pop(name) for name in ("job", "source", "output_dir")
    )
    parameters = inspect.signature(job).parameters
    if "recipe" in options:
        options["recipe"] = replace(
            parameters["recipe"].default, **dict(options["recipe"])
        )
    if "output_dir" in parameters:
        options["output_dir"] = output_dir

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("inclina").setLevel(logging.INFO)
    spark = get_session()
    result = job(spark, source, **options)
    if job not in WRITE_JOBS:
        Output(spark, output_dir).store(f"results/{job.__name__}", result)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    help_text = f"default: {default}"
    if isinstance(default, Recipe):
        command.add_argument(
            flag,
            nargs="+",
            type=_recipe_setting,
            default=[],
            metavar="NAME=VALUE",
            help=help_text,
        )
    elif isinstance(default, bool):
        action = argparse.BooleanOptionalAction
        command.add_argument(flag, action=action, default=default, help=help_text)
    elif isinstance(default, tuple):
        command.add_argument(
            flag, nargs="*", default=default, metavar="NAME", help=help_text
        )
    else:
        parse = json.loads if isinstance(default, dict) else type(default)
        command.add_argument(flag, type=parse, default=default, help=help_text)


def _recipe_setting(argument: str) -> tuple[str, object]:
    name, _, value = argument.partition("=")
    field_names = [field.name for field in fields(Recipe)]
    if name not in field_names:
        raise argparse.ArgumentTypeError(f"{name} is none of {', '.join(field_names)}")
    return name, json.loads(value)
