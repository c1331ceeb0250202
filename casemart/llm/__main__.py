"""Run a corpus query on a lake and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from casemart.llm import queries
from casemart.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="python -m casemart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="query", metavar="QUERY")
    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--lake", required=True, help="the folder with the corpus tables"
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    args = parser.parse_args(argv)
    spark = build_session(
        "casemart-corpus", dict(setting.split("=", 1) for setting in args.conf)
    )
    QUERIES[args.query](spark, args.lake).write.parquet(args.output)


if __name__ == "__main__":
    main()
