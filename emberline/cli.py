"""Command-line interface. Each job is a subcommand with options derived from its signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import (
    dashboards,
    database,
    enrichment,
    event_time,
    late_data,
    monitoring,
    payloads,
    reports,
    routing,
    topics,
)
from emberline.session import build_session
from emberline.sources.tables import read_table
from emberline.streaming.arrivals import arrange_by_arrival
from emberline.streaming.revisions import compact_results, read_results
from emberline.streaming.runner import RunOptions


def show_table(spark: SparkSession, table: str) -> DataFrame:
    """Print the first rows of a stored table."""
    return read_table(spark, table)


def show_results(
    spark: SparkSession, output: str, name: str, end_of_input: bool = False
) -> DataFrame:
    """Preview the current results for one output of an event-time job."""
    return read_results(spark, output, name, end_of_input=end_of_input)


COMMANDS = (
    monitoring.monitor_sensors,
    monitoring.track_running_maxima,
    event_time.summarise_windows,
    event_time.track_running_state,
    event_time.watch_trends,
    event_time.raise_timer_alerts,
    event_time.raise_pattern_alerts,
    event_time.publish_results,
    compact_results,
    late_data.keep_window_maxima,
    late_data.store_window_maxima,
    late_data.repair_window_maxima,
    routing.route_readings,
    routing.split_by_quality,
    routing.split_orders,
    routing.load_strictly,
    enrichment.join_sensor_info,
    enrichment.enrich_readings,
    enrichment.join_placements,
    dashboards.list_warm_sensors,
    dashboards.publish_dashboard,
    dashboards.publish_leaderboard,
    dashboards.publish_window_rankings,
    dashboards.publish_latest_records,
    dashboards.publish_daily_traffic,
    dashboards.publish_hot_items,
    topics.relay_topic,
    topics.dispatch_messages,
    topics.publish_in_buckets,
    topics.route_messages,
    topics.feed_sensor_stats,
    topics.store_minute_stats,
    database.import_table,
    database.load_database,
    database.append_history,
    database.correct_history,
    database.follow_corrections,
    database.condense_history,
    database.backfill_history,
    database.maintain_sensor_stats,
    database.insert_warm_readings,
    payloads.export_readings,
    payloads.ingest_json,
    payloads.ingest_csv,
    reports.deliver_reports,
    arrange_by_arrival,
    show_table,
    show_results,
)


def build_parser(
    jobs: Sequence[Callable] = COMMANDS, program: str = "emberline"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run one of the jobs.")
    parser.add_argument(
        "--master", help="a Spark master such as local[8]; not under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_cli_parameters(job):
            _add_parameter(subparser, parameter)
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    values = dict(vars(args))
    if "every" in values:
        values["options"] = RunOptions(
            args.every, args.max_files, args.restarts, args.restart_delay_s
        )
    result = args.job(
        spark, **{p.name: values[p.name] for p in _get_cli_parameters(args.job)}
    )
    if isinstance(result, DataFrame):
        result.show(truncate=60)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = (parser or build_parser()).parse_args(argv)
    with build_session(f"emberline-{args.job.__name__}", args.master) as spark:
        run_command(spark, args)


class _AddSetting(argparse.Action):
    """Collect repeated NAME=VALUE options into a dict."""

    def __call__(self, parser, namespace, text, option_string=None) -> None:
        name, separator, value = text.partition("=")
        if not separator:
            parser.error(f"{option_string} takes NAME=VALUE")
        setattr(namespace, self.dest, {**getattr(namespace, self.dest), name: value})


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the session and any only settable from Python."""
    return [
        parameter
        for parameter in list(inspect.signature(job).parameters.values())[1:]
        if parameter.default is parameter.empty
        or isinstance(parameter.default, str | int | float | Mapping | RunOptions)
    ]


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{_to_kebab_case(parameter.name)}"
    default = parameter.default
    if default is parameter.empty:
        arg_type = int if parameter.annotation == "int" else str
        subparser.add_argument(flag, required=True, type=arg_type)
    elif isinstance(default, Mapping):
        subparser.add_argument(
            flag, action=_AddSetting, default=default, metavar="NAME=VALUE"
        )
    elif isinstance(default, RunOptions):
        subparser.add_argument(
            "--every", help="keep running, at an interval such as '30 seconds'"
        )
        subparser.add_argument(
            "--max-files", type=int, help="the most input files in one batch"
        )
        subparser.add_argument("--restarts", type=int, default=default.restarts)
        subparser.add_argument(
            "--restart-delay-s", type=float, default=default.restart_delay_s
        )
    elif isinstance(default, bool):
        subparser.add_argument(flag, action="store_true")
    else:
        subparser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
