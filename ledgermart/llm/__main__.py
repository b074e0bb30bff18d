"""Apply one corpus operator to a directory of tables and save the result."""

import argparse
import inspect
from collections.abc import Sequence

from ledgermart.llm.queries import QUERIES
from ledgermart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query in its own Spark session."""
    parser = argparse.ArgumentParser(
        prog="python -m ledgermart.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--input", required=True, metavar="FOLDER", help="holds the tables"
        )
        subparser.add_argument(
            "--save", required=True, metavar="PATH", help="a new Parquet folder"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with build_session(f"ledgermart {args.query.__name__}") as spark:
        args.query(spark, args.input).write.parquet(args.save)


if __name__ == "__main__":
    main()
