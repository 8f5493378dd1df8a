"""Command-line interface. Each command runs one job, started manually or by a scheduler."""

import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakewarden.cli.arguments import build_parser
from lakewarden.plans.catalog import get_all_queries
from lakewarden.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print or write the DataFrame it returns, if any."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, query in get_all_queries().items():
            print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")
        return
    result_df = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
