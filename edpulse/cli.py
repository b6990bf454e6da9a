"""The command line: ``python -m edpulse <command>``. Jobs print their report as JSON."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from edpulse.functions.months import recent_months
from edpulse.plans import bronze, compaction, profiles
from edpulse.plans.backfill import backfill, is_built
from edpulse.plans.polling import land_new_batches
from edpulse.plans.refresh import refresh_recent, run_cycle
from edpulse.plans.restatement import restate
from edpulse.plans.runs import Run
from edpulse.plans.warehouse import Warehouse
from edpulse.queries.catalog import all_queries
from edpulse.queries.inputs import Deployment
from edpulse.session import build_session
from edpulse.settings import PERIODS, JournalSettings, ReportScope
from edpulse.sources.exports import Exports, read_validated_export
from edpulse.sources.lake import Lake
from edpulse.streaming.alerts import follow_alerts
from edpulse.streaming.deliveries import read_export_stream
from edpulse.streaming.journal import follow_journal, read_new_lines_stream
from edpulse.streaming.layers import follow_indicators, start_stays_stream
from edpulse.streaming.staff import follow_staff_activity
from edpulse.streaming.visits import follow_matches, follow_visit_state

# In the order in which they start: most of the others read the lines that the first one lands.
STREAMS = ("journal", "stays", "visits", "matches", "staff", "alerts", "indicators")


def _read_export(spark: SparkSession, args: argparse.Namespace, name: str) -> DataFrame:
    return read_validated_export(spark, args.exports, name, args.settings.columns)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> dict:
    return backfill(
        spark,
        args.exports,
        args.lake,
        months=args.months,
        as_of=args.as_of,
        run_id=args.run_id,
        settings=args.settings,
    )


def _cycle(spark: SparkSession, args: argparse.Namespace) -> dict:
    lake = Lake(spark, args.lake)
    exports = Exports.read(spark, args.exports, args.settings.columns)
    months = recent_months(args.as_of, args.last) if is_built(lake) else None
    registry = bronze.read_registry_for(
        lake, args.exports, months, args.settings.columns
    )
    return run_cycle(
        lake,
        exports._replace(stay_registry=registry),
        args.as_of,
        args.last,
        settings=args.settings,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> dict:
    lake = Lake(spark, args.lake)
    journal = _read_export(spark, args, "journal")
    registry = bronze.read_registry_for(
        lake, args.exports, recent_months(args.as_of, args.last), args.settings.columns
    )
    return refresh_recent(
        lake, journal, registry, args.as_of, args.last, settings=args.settings
    )


def _poll(spark: SparkSession, args: argparse.Namespace) -> dict:
    return land_new_batches(
        Lake(spark, args.lake), _read_export(spark, args, "journal")
    )


def _restate(spark: SparkSession, args: argparse.Namespace) -> dict:
    return restate(
        Lake(spark, args.lake),
        spark.read.parquet(args.late),
        args.as_of,
        args.run_id,
        args.settings,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> dict:
    warehouse = Warehouse(spark, args.warehouse, args.database)
    return warehouse.publish(
        Lake(spark, args.lake), args.months, args.as_of, settings=args.settings
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> dict:
    return compaction.compact(
        Lake(spark, args.lake), args.tables, args.months, args.file_mib * 2**20
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    if {"stays", "indicators"} <= set(args.streams):
        raise SystemExit(
            "stays and indicators both write the gold tables; give each a lake of its own"
        )
    lake = Lake(spark, args.lake)
    codes = args.settings.codes
    columns = args.settings.columns

    def inbox(export: str) -> DataFrame:
        return read_export_stream(
            spark, f"{args.exports}/{export}.parquet", export, args.max_files, columns
        )

    registry = partial(bronze.read_registry_for, lake, args.exports, columns=columns)
    mode = {"until_done": args.until_done}
    start = {
        "journal": lambda: follow_journal(lake, inbox("journal"), **mode),
        "stays": lambda: start_stays_stream(
            lake, args.settings, read_registry=registry, with_gold=True, **mode
        ),
        "visits": lambda: follow_visit_state(lake, codes, **mode),
        "matches": lambda: follow_matches(
            lake, read_new_lines_stream(lake), inbox("stay_registry"), codes, **mode
        ),
        "staff": lambda: follow_staff_activity(
            lake, _read_export(spark, args, "user_roles"), **mode
        ),
        "alerts": lambda: follow_alerts(
            lake, read_new_lines_stream(lake), codes, **mode
        ),
        "indicators": lambda: follow_indicators(
            lake, inbox("stay_versions"), lake.boxes.read(), **mode
        ),
    }
    for name in sorted(set(args.streams), key=STREAMS.index):
        stream = start[name]()
        if args.until_done:
            stream.awaitTermination()
    if not args.until_done:
        spark.streams.awaitAnyTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    takes = inspect.signature(query).parameters
    options = {}
    understood = {"exports", *takes}
    if "source" in takes:
        understood |= {"lake", "settings"}
    if "scope" in takes:
        understood |= {"period", "sites", "start", "end"}
        options["scope"] = ReportScope(
            args.period or takes["scope"].default.period,
            args.sites,
            args.start,
            args.end,
        )
    options |= {
        name: getattr(args, name) for name in ("as_of", "start") if name in takes
    }

    given = {
        name
        for name in ("exports", "lake", "as_of", "period", "sites", "start", "end")
        if getattr(args, name)
    }
    given |= {"settings"} if args.settings != JournalSettings() else set()
    needed = options.keys() - {"scope"} | (set() if args.lake else {"exports"})
    for names, complaint in (
        (given - understood, "does not take"),
        (needed - given, "needs"),
    ):
        if names:
            raise SystemExit(
                f"{args.name} {complaint} "
                + ", ".join(f"--{n.replace('_', '-')}" for n in sorted(names))
            )

    source = (
        Deployment(args.exports, args.lake, args.settings)
        if "source" in takes
        else args.exports
    )
    rows = query(spark, source, **options)
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)


def _write_profiles(lake: Lake, reports: dict, layers: Sequence[str]) -> str:
    """Example rows are patient data, so profiles go to a folder of the lake and are not printed."""
    folder = f"{lake.root}/profiles/{Run().run_id}"
    for name, profile in profiles.profile_written_partitions(
        lake, reports, layers
    ).items():
        profile.columns.write.parquet(f"{folder}/columns/table_name={name}")
        profile.examples.write.parquet(f"{folder}/examples/{name}")
    return folder


def _settings_file(path: str) -> JournalSettings:
    return JournalSettings.from_mapping(
        json.loads(Path(path).read_text(encoding="utf-8"))
    )


_OPTIONS = {
    "--exports": {"help": "folder that holds the exports, as <name>.parquet"},
    "--lake": {"help": "root folder of the lake's tables"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "local time at which open stays end",
    },
    "--run-id": {"help": "give the same id again to resume a stopped run"},
    "--months": {"nargs": "+", "help": "months as yyyy-MM (default: all)"},
    "--last": {"type": int, "default": 2, "help": "number of months (default: 2)"},
    "--settings": {
        "type": _settings_file,
        "default": JournalSettings(),
        "help": "JSON file with other codes, columns or time_formats",
    },
    "--profile": {
        "nargs": "+",
        "choices": profiles.LAYERS,
        "help": "also profile what is written in these layers",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="edpulse", description="Emergency department analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler, summary: str, required: str, optional: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.lstrip("_"), help=summary, description=summary
        )
        sub.set_defaults(handler=handler, profile=None)
        for option in f"{required} {optional}".split():
            sub.add_argument(
                option, required=option in required.split(), **_OPTIONS[option]
            )
        return sub

    building = "--exports --lake --as-of"
    recent = "--last --settings --profile"
    command(
        _backfill,
        "build every layer",
        f"{building} --run-id",
        "--months --settings --profile",
    )
    command(
        _cycle,
        "build everything the first time, and afterwards reload the lists and refresh",
        building,
        recent,
    )
    command(
        _refresh, "poll the journal and recompute the latest months", building, recent
    )
    command(
        _poll,
        "land the new batches of a growing journal",
        "--exports --lake",
        "--settings",
    )

    sub = command(
        _restate,
        "carry late lines into published months",
        "--lake --as-of --run-id",
        "--settings --profile",
    )
    sub.add_argument(
        "late", help="Parquet file or folder with the late rows of the journal"
    )

    sub = command(
        _publish,
        "publish stays and gold tables by name",
        "--lake --as-of",
        "--months --settings",
    )
    sub.add_argument("warehouse", help="root folder of the named tables")
    sub.add_argument(
        "--database",
        default="default",
        help="database in the session's catalog (default: default)",
    )

    sub = command(
        _compact,
        "merge the small files that continuous loading leaves",
        "--lake",
        "--months",
    )
    sub.add_argument(
        "--tables",
        nargs="+",
        choices=compaction.COMPACTABLE_TABLES,
        default=compaction.COMPACTABLE_TABLES,
    )
    sub.add_argument(
        "--file-mib",
        type=int,
        default=128,
        help="size of the files to aim for (default: 128)",
    )

    sub = command(
        _follow,
        "keep tables current as files are added to the exports",
        "--exports --lake",
        "--settings",
    )
    sub.add_argument("streams", nargs="+", choices=STREAMS)
    sub.add_argument(
        "--max-files",
        type=int,
        help="most files to take in one delivery (default: all that wait)",
    )
    sub.add_argument(
        "--until-done", action="store_true", help="stop once the waiting files are done"
    )

    sub = command(
        _query,
        "run a ready-made query on the exports or a lake",
        "",
        "--exports --lake --as-of --settings",
    )
    sub.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    sub.add_argument("--period", choices=PERIODS, help="how finely to report")
    sub.add_argument("--sites", nargs="+", help="sites to report on (default: all)")
    sub.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="first moment to report on, or to predict",
    )
    sub.add_argument(
        "--end", type=datetime.fromisoformat, help="first moment to leave out"
    )
    sub.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show the first rows)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("edpulse").setLevel(logging.INFO)
    spark = build_session()
    report = args.handler(spark, args)
    if args.profile:
        report["profile"] = _write_profiles(
            Lake(spark, args.lake), report, args.profile
        )
    if report is not None:
        print(json.dumps(report))
