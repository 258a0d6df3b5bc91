"""Run a corpus query: ``python -m shelfcast.llm NAME --data FOLDER [--output FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from shelfcast.execution import start_session
from shelfcast.llm import queries

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Write the result as Parquet, or print its first rows."""
    parser = argparse.ArgumentParser(
        "shelfcast.llm", description="Prepare a text corpus."
    )
    parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument(
        "--data", required=True, help="a folder with one NAME.parquet per table"
    )
    parser.add_argument("--output", help="a new folder for the result")
    args = parser.parse_args(arguments)
    result = QUERIES[args.name](start_session(f"shelfcast {args.name}"), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
