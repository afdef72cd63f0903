"""CLI with one subcommand per batch job, ``stream`` for streaming jobs and ``query`` for predefined queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from floorglow.jobs import (
    extracts,
    learning,
    maps,
    nightly,
    reach,
    statistics,
    training,
    visit_table,
)
from floorglow.jobs.scope import InvalidScope
from floorglow.plans import discover_queries
from floorglow.session import build_session
from floorglow.sources.model_store import ModelStore
from floorglow.sources.tables import Tables
from floorglow.streaming import feeds, ingest, live_maps, live_tables, sessions

JOBS: dict[str, Callable] = {
    "extract": extracts.run_visit_extract,
    "client-extract": extracts.run_client_extract,
    "pull": extracts.run_pull,
    "hourly-slices": extracts.run_hourly_slices,
    "load-extracts": extracts.run_extract_load,
    "merge-visits": visit_table.run_visit_merge,
    "export-stats": statistics.run_stats_export,
    "locate-export": statistics.run_locate_export,
    "locate-stats": statistics.run_locate_stats,
    "screened-stats": statistics.run_screened_stats,
    "trim-signals": statistics.run_percentile_trim,
    "daily-maps": maps.run_daily_maps,
    "draw-maps": maps.run_map_pictures,
    "archived-day-maps": maps.run_archived_day_maps,
    "period-maps": maps.run_period_maps,
    "nightly": nightly.run_nightly,
    "train": training.run_training,
    "train-lookback": training.run_lookback_training,
    "promote": training.run_promotion,
    "summarise-reach": reach.run_reach_summaries,
    "learn-roles": learning.run_role_classifier,
    "learn-segments": learning.run_visit_segments,
    "test-forecast": learning.run_forecast_backtest,
}

# Each streaming job takes the input stream, the tables, the output directory and the trigger interval.
STREAMS: dict[str, Callable] = {
    "ingest": lambda stream_df, tables, *args: ingest.start_measurement_ingest(
        stream_df, tables["sensors"], *args
    ),
    "presence": lambda stream_df, tables, *args: live_tables.minute_presence_rollup(
        tables["sensors"]
    ).start(stream_df, *args),
    "visits": lambda stream_df, tables, *args: sessions.start_visit_sessions(
        stream_df, *args
    ),
    "sensor-days": lambda stream_df, tables, *args: live_tables.sensor_days().start(
        stream_df, *args
    ),
    "audience": lambda stream_df, tables, *args: live_tables.sliding_audience_rollup().start(
        stream_df, *args
    ),
    "alerts": lambda stream_df, tables, *args: live_tables.long_stay_alerts_rollup().start(
        stream_df, *args
    ),
    "maps": live_maps.start_live_maps,
    "extract-files": lambda stream_df, tables, *args: ingest.start_extract_ingest(
        stream_df, *args
    ),
}

# Type converter and help text for each job parameter. Defaults and required flags come from the job's signature.
_OPTIONS: dict[str, tuple[Callable, str]] = {
    "client": (str, "only this client's sites"),
    "campaign": (int, "only this site"),
    "start": (
        datetime.fromisoformat,
        "start of the period, such as '2025-09-26 08:00:00'",
    ),
    "end": (datetime.fromisoformat, "end of the period"),
    "day": (date.fromisoformat, "the day to draw"),
    "first_day": (date.fromisoformat, "first day of the range"),
    "last_day": (date.fromisoformat, "last day of the range"),
    "last_load": (date.fromisoformat, "the last day of loads to merge"),
    "first_load": (
        date.fromisoformat,
        "look for new rows from this day of loads on; by default the newest merged one",
    ),
    "run_date": (date.fromisoformat, "the date that the run stands for"),
    "lookback_days": (int, "days before the run date to use"),
    "days_per_step": (int, "days to publish in one pass"),
    "train": (
        training.parse_flag,
        "true to fit models, false to use the latest stored ones",
    ),
    "shoppers_only": (
        training.parse_flag,
        "true to leave out staff, equipment and fleeting devices",
    ),
    "net_stays": (
        training.parse_flag,
        "false to let the staff filter count the silence before a visit as stay",
    ),
    "draw": (training.parse_flag, "false to publish surfaces without pictures"),
    "rerun": (training.parse_flag, "true to redo days that are already published"),
    "extracts": (
        str,
        "output folder of the extract command, to read instead of the extract_lines table",
    ),
    "export": (str, "output folder of the export-stats command"),
    "files": (str, "folder of daily statistics files"),
    "pictures": (str, "folder to draw the maps in as well"),
    "quarter_turns": (int, "counter-clockwise quarter turns of each picture"),
    "cov_model": (str, "covariance family of the model to use"),
    "trend": (str, "trend of the model to use"),
    "percent": (float, "central share of signals to keep"),
    "load": (str, "name under which this load's lines are kept"),
    "name": (str, "new name for the saved model"),
}


def _get_help_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.name not in ("tables", "out")
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print so many rows of the result",
    )
    job_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    job_parser.add_argument("--out", required=True, help="the job's output folder")
    job_parser.add_argument(
        "--format", default="parquet", help="file format of the input tables"
    )
    job_parser.add_argument(
        "--readers", type=Path, help="JSON file of reader settings by table name"
    )
    job_parser.add_argument(
        "--models", help="model store to read instead of the stored_models table"
    )

    parser = argparse.ArgumentParser(
        prog="floorglow", description="Indoor presence analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            parents=[job_parser],
            help=_get_help_summary(job),
            description=inspect.getdoc(job),
        )
        for parameter in _get_job_parameters(job):
            converter, help_text = _OPTIONS[parameter.name]
            required = parameter.default is inspect.Parameter.empty
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=converter,
                help=help_text,
                required=required,
                default=parameter.default,
            )

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[job_parser],
        help="Run a live job on a folder of arriving files.",
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    stream_parser.add_argument(
        "--interval",
        help="keep running with this trigger, such as '1 minute'; else catch up and stop",
    )

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="Run a ready-made query over all sites."
    )
    query_parser.add_argument(
        "query",
        choices=discover_queries(),
        metavar="query",
        help="a name that the queries command lists",
    )
    query_parser.add_argument(
        "--save", help="new folder to write the result to as Parquet"
    )
    subparsers.add_parser(
        "queries", help="List the ready-made queries with what each returns."
    )
    return parser


def _run_command(args: argparse.Namespace) -> DataFrame | Sequence[DataFrame] | None:
    spark = build_session(f"floorglow {args.command}")
    if args.command == "query":
        result = discover_queries()[args.query](spark, args.tables)
        if args.save:
            result.write.parquet(args.save)
        return result

    reader_configs = json.loads(args.readers.read_text()) if args.readers else {}
    tables = Tables(spark, args.tables, args.format, readers=reader_configs)
    if args.models:
        store = ModelStore(tables, args.models)
        if store.version() == 0:
            raise FileNotFoundError(f"No model store has been saved in {args.models}")
        tables = replace(tables, overrides={"stored_models": store.read()})
    if args.command == "stream":
        read_stream = (
            feeds.extract_file_feed
            if args.job == "extract-files"
            else feeds.measurement_feed
        )
        stream_df = read_stream(spark, args.landing)
        feeds.await_all(STREAMS[args.job](stream_df, tables, args.out, args.interval))
        return None
    job = JOBS[args.command]
    return job(
        tables,
        args.out,
        **{p.name: getattr(args, p.name) for p in _get_job_parameters(job)},
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("floorglow").setLevel(logging.INFO)
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        print(
            "\n".join(
                f"{name:28}{_get_help_summary(query)}"
                for name, query in discover_queries().items()
            )
        )
        return
    if args.command == "query" and not (args.show or args.save):
        parser.error("a query needs --show or --save")
    try:
        result = _run_command(args)
    except (InvalidScope, FileNotFoundError) as error:
        parser.error(str(error))
    if args.show and result is not None:
        for df in [result] if isinstance(result, DataFrame) else result:
            df.show(args.show, truncate=40)
