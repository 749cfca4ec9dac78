"""`python -m hirescope.llm`: write one of the corpus datasets as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from hirescope.llm import datasets
from hirescope.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Apply the named operator to a folder's documents and save its result."""
    operators = {
        name: function
        for name, function in inspect.getmembers(datasets, inspect.isfunction)
        if function.__module__ == datasets.__name__
    }
    parser = argparse.ArgumentParser(prog="hirescope.llm", description=main.__doc__)
    parser.add_argument("name", choices=operators)
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--save", required=True, help="new folder for the result")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.local_cores)
    operators[args.name](spark, args.tables).write.parquet(args.save)


if __name__ == "__main__":
    main()
