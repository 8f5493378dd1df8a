"""The arguments of each command."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import lakewarden
from lakewarden.cli import commands
from lakewarden.functions.times import HOUR
from lakewarden.operators.dashboard import TIME_RANGE
from lakewarden.operators.gauges import SCRAPE_INTERVAL
from lakewarden.operators.healing import SWEEP_SIZE
from lakewarden.plans.catalog import get_all_queries
from lakewarden.sources.inputs import ORDER_FORMATS


def _not_blank(text: str) -> str:
    if not text.strip():
        raise ArgumentTypeError("must not be empty")
    return text


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _required_option(purpose: str) -> dict:
    return {"required": True, "type": _not_blank, "help": purpose}


def _flag_option(purpose: str) -> dict:
    return {"action": "store_true", "help": purpose}


_OPTIONS = {
    "--root": _required_option("folder or URI of the warehouse"),
    "--database": {
        "type": Path,
        "help": "TOML file: keep the mart and the ledgers over JDBC",
    },
    "--run-id": _required_option("id of the run"),
    "--dag-id": _required_option("id of the run's schedule"),
    "--requests": _required_option("Parquet table of run requests"),
    "--orders": _required_option("Parquet table of raw orders"),
    "--messages": _required_option("Parquet table of order messages"),
    "--specs": _required_option("Parquet table of check specifications"),
    "--rules": {"help": "Parquet table that maps checks to actions"},
    "--resume": _flag_option("skip the runs that have succeeded"),
    "--size": {"type": int, "default": SWEEP_SIZE, "help": "how many runs to heal"},
    "--all": _flag_option("heal the whole backlog"),
    "--dry-run": _flag_option("only report, and write nothing"),
    "--checkpoint": _required_option("where the stream saves its progress"),
    "--every": {
        "type": float,
        "default": SCRAPE_INTERVAL.seconds,
        "help": "seconds per batch",
    },
    "--once": _flag_option("stop when no input is left"),
    "--keep-going": _flag_option("go on after a failed batch"),
    "--prefix": {"default": "", "help": "put before each metric name"},
    "--samples": _required_option("folder of the sample store"),
    "--end": {
        "type": _instant,
        "help": "ISO time, UTC unless it says; default: newest sample",
    },
    "--hours": {
        "type": float,
        "default": TIME_RANGE / HOUR,
        "help": "length of the range",
    },
    "--instance": _required_option("name of this installation"),
    "--data-dir": _required_option("folder with one <table>.parquet per input table"),
    "--output": {"help": "write the result to this new Parquet folder"},
    "--show": {"type": int, "default": 20, "help": "how many rows to print otherwise"},
}
_STORAGE_OPTIONS = ("--root", "--database")
_STREAMING_OPTIONS = ("--checkpoint", "--every", "--once")
_OUTPUT_OPTIONS = ("--output", "--show")


def build_parser() -> ArgumentParser:
    """A parser that sets ``command`` to the function to call, or to None for ``list``."""
    parser = ArgumentParser(prog="lakewarden", description=lakewarden.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *options: str) -> ArgumentParser:
        own = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        own.set_defaults(command=command)
        for option in options:
            own.add_argument(option, **_OPTIONS[option])
        return own

    add(commands.init, *_STORAGE_OPTIONS)
    run = add(
        commands.run,
        *_STORAGE_OPTIONS,
        "--run-id",
        "--dag-id",
        "--rules",
        *_OUTPUT_OPTIONS
    )
    source = run.add_mutually_exclusive_group()
    source.add_argument("--orders", help="files of orders; by default, sample orders")
    source.add_argument(
        "--landed", **_flag_option("start from the run's stored bronze")
    )
    run.add_argument(
        "--format", choices=ORDER_FORMATS, default="parquet", help="of the orders"
    )
    add(
        commands.backfill,
        *_STORAGE_OPTIONS,
        "--requests",
        "--orders",
        "--resume",
        *_OUTPUT_OPTIONS
    )
    add(
        commands.follow,
        *_STORAGE_OPTIONS,
        "--requests",
        "--orders",
        "--rules",
        *_STREAMING_OPTIONS,
        "--keep-going"
    )
    add(commands.publish, *_STORAGE_OPTIONS, "--run-id", *_OUTPUT_OPTIONS)
    add(commands.repair, *_STORAGE_OPTIONS, "--requests", "--dry-run", *_OUTPUT_OPTIONS)
    merge = add(commands.merge, *_STORAGE_OPTIONS, "--requests", *_OUTPUT_OPTIONS)
    merge.add_argument("table", choices=commands.MERGED_TABLES)
    add(commands.ingest, *_STORAGE_OPTIONS, "--run-id", "--messages", *_OUTPUT_OPTIONS)
    add(commands.live_mart, "--root", "--messages", *_STREAMING_OPTIONS)
    add(commands.check, *_STORAGE_OPTIONS, "--requests", "--specs", *_OUTPUT_OPTIONS)
    add(commands.heal, *_STORAGE_OPTIONS, "--run-id", "--rules")
    add(
        commands.sweep,
        *_STORAGE_OPTIONS,
        "--rules",
        "--size",
        "--all",
        *_OUTPUT_OPTIONS
    )
    watch = add(commands.watch, *_STORAGE_OPTIONS, "--rules", *_STREAMING_OPTIONS)
    watch.add_argument("subject", choices=commands.WATCH_TARGETS)
    add(commands.sync, *_STORAGE_OPTIONS)
    add(commands.compact, "--root")
    add(commands.gauges, *_STORAGE_OPTIONS, "--prefix", *_OUTPUT_OPTIONS)
    add(commands.scrape, *_STORAGE_OPTIONS, "--samples", "--instance", *_OUTPUT_OPTIONS)
    dashboard = add(commands.dashboard, "--samples", *_OUTPUT_OPTIONS)
    dashboard.add_argument("view", choices=commands.DASHBOARD_VIEWS)
    add(commands.replay, "--samples", "--end", "--hours", *_OUTPUT_OPTIONS)
    report = add(commands.report, *_STORAGE_OPTIONS, *_OUTPUT_OPTIONS)
    report.add_argument("subject", choices=commands.REPORTS)
    export = add(commands.export, *_STORAGE_OPTIONS, "--data-dir")
    export.add_argument(
        "--requests", help="also copy these run requests and their bronze"
    )
    export.add_argument("--samples", help="also copy this sample store")
    query = add(commands.query, "--data-dir", *_OUTPUT_OPTIONS)
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser
