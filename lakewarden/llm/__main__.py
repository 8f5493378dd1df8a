"""Run a corpus query: ``python -m lakewarden.llm NAME DATA_DIR OUTPUT``."""

from argparse import ArgumentParser

from lakewarden.llm.queries import CORPUS_QUERIES
from lakewarden.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Write the result of the named query to a new Parquet directory."""
    parser = ArgumentParser(
        prog="lakewarden.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in CORPUS_QUERIES:
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(query.__name__, help=summary)
        subparser.add_argument(
            "data_dir", help="folder with one <table>.parquet per corpus table"
        )
        subparser.add_argument("output", help="new Parquet folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
