"""Command-line interface: run one corpus query and write its full result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from quotefolio.llm import queries
from quotefolio.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quotefolio.llm", description=__doc__)
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("--data", required=True, help="a folder of Parquet tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
