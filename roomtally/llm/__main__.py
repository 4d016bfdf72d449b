"""Run one corpus query on a directory of input tables and write the full result to Parquet."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from roomtally.llm import queries
from roomtally.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = ArgumentParser(prog="roomtally.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet table for the result"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("roomtally").setLevel(logging.INFO)
    queries_by_name[args.name](start_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
