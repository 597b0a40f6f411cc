"""Command-line interface: one subcommand per job, with options generated from the job's signature."""

import argparse
import dataclasses
import inspect
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ratingflow.config import ModelSettings
from ratingflow.plans import Results, catalog, ingest, intake, serving, training
from ratingflow.queries.registry import all_queries
from ratingflow.session import start_session
from ratingflow.sources.keyed_table import read_table
from ratingflow.sources.scratch import write_and_read
from ratingflow.sources.store import Store
from ratingflow.streaming import activity, log_feeds
from ratingflow.streaming import serving as live_serving


def run_query(spark: SparkSession, name: str, data_dir: str) -> Results:
    """Run a registered query against a data directory."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    return {name: queries[name](spark, data_dir)}


def show_tables(spark: SparkSession, folder: str) -> Results:
    """Show the tables in a job's output folder."""
    store = Store(spark, folder)
    return {name: read_table(store, name) for name in store.tables}


JOBS: tuple[Callable[..., Results], ...] = (
    ingest.clean_export,
    ingest.clean_deliveries_by_line,
    ingest.inspect_deliveries,
    ingest.reclean_export,
    ingest.quarantine_export,
    ingest.profile_log,
    ingest.summarise_periods,
    ingest.compact_log,
    catalog.load_master_tables,
    catalog.merge_recipe_export,
    catalog.refresh_onboarding_list,
    catalog.look_up_recipe,
    intake.add_starter_ratings,
    intake.add_submitted_reviews,
    intake.add_review,
    intake.screen_submissions,
    intake.assign_newcomer_ids,
    intake.update_current_ratings,
    training.split_log,
    training.train_model,
    training.warm_start,
    training.add_new_recipes,
    training.evaluate_model,
    training.promote_model,
    training.backtest_export,
    training.tune_model,
    training.monitor_model,
    serving.retrain_and_serve,
    serving.serve_newcomers,
    serving.answer_visitor,
    serving.credit_suggestions,
    serving.serve_from_model,
    serving.publish_top_recipes,
    serving.suggest_from_interest,
    serving.rebuild,
    log_feeds.stream_deliveries,
    log_feeds.stream_intake,
    activity.stream_preferences,
    activity.stream_newly_popular,
    activity.stream_daily_chart,
    activity.stream_follow_ups,
    live_serving.stream_answers,
    live_serving.stream_user_vectors,
    live_serving.stream_service,
    run_query,
    show_tables,
)


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: typing.Any, default: typing.Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if kind is ModelSettings:
        for field in dataclasses.fields(kind):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    elif isinstance(kind, types.UnionType):
        parser.add_argument(flag, type=typing.get_args(kind)[0])
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, type=kind, required=True)
    elif kind is bool:
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help=f"default: {default}",
        )
    elif typing.get_origin(kind) is tuple:
        parser.add_argument(
            flag,
            type=typing.get_args(kind)[0],
            nargs="+",
            default=default,
            help=f"default: {default}",
        )
    else:
        parser.add_argument(
            flag, type=kind, default=default, help=f"default: {default}"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ratingflow", description="Turn recipe reviews into personal suggestions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _job_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            help="rows to print of each result (default: 40)",
        )
        subparser.add_argument(
            "--save-to",
            metavar="DIR",
            help="also write each result to a new DIR/<name>.parquet",
        )
    return parser


def _job_parameters(job: Callable[..., Results]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _sort_for_display(rows: DataFrame) -> DataFrame:
    """Sort ranked lists, which are stored unsorted, by their leading key columns and then by ``pos``."""
    return (
        rows.orderBy(rows.columns[: rows.columns.index("pos") + 1])
        if "pos" in rows.columns
        else rows
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options["job"]
    if "settings" in inspect.signature(job).parameters:
        options["settings"] = ModelSettings(
            **{f.name: options[f.name] for f in dataclasses.fields(ModelSettings)}
        )
    job_kwargs = {
        parameter.name: options[parameter.name] for parameter in _job_parameters(job)
    }
    results = job(start_session(f"ratingflow {job.__name__}"), **job_kwargs)
    for name, df in results.items():
        if options["save_to"]:
            df = write_and_read(
                df.sparkSession, df, f"{options['save_to']}/{name}.parquet"
            )
        if options["show"] > 0:
            print(name)
            _sort_for_display(df).show(options["show"], truncate=80)
