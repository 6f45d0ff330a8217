"""Run one query from the command line: ``python -m candlehouse.queries``."""

import argparse
import inspect
from collections.abc import Sequence

from candlehouse.queries.catalogue import get_all_queries
from candlehouse.session import build_session
from candlehouse.storage import scratch


def main(argv: Sequence[str] | None = None) -> None:
    queries = get_all_queries()
    parser = argparse.ArgumentParser(
        prog="candlehouse.queries",
        description="Run a query over a data folder, or without arguments, list them all.",
    )
    parser.add_argument("query", nargs="?", choices=queries, metavar="QUERY")
    parser.add_argument(
        "data_dir",
        nargs="?",
        metavar="DATA_DIR",
        help="the folder that holds the tables",
    )
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="a new path for the result as Parquet; else it is previewed",
    )
    args = parser.parse_args(argv)

    if args.query is None:
        for name, query in queries.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    elif args.data_dir is None:
        print(inspect.getdoc(queries[args.query]))
    else:
        spark = build_session()
        with scratch(spark):
            result_df = queries[args.query](spark, args.data_dir)
            if args.output:
                result_df.write.parquet(args.output)
            else:
                result_df.show(truncate=40)


if __name__ == "__main__":
    main()
