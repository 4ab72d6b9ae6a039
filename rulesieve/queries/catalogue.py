"""List the available queries with their descriptions, or run one by name."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rulesieve.cli import configure_logging
from rulesieve.queries import (
    deliveries,
    labelling,
    models,
    monitoring,
    rule_files,
    rule_reports,
    streams,
)
from rulesieve.session import build_session


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            labelling,
            deliveries,
            rule_files,
            rule_reports,
            monitoring,
            streams,
            models,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    queries = all_queries()
    parser = argparse.ArgumentParser(
        prog="python -m rulesieve.queries", description=__doc__
    )
    parser.add_argument(
        "name",
        nargs="?",
        choices=queries,
        metavar="name",
        help="leave it out to list the queries",
    )
    parser.add_argument(
        "data_dir", nargs="?", default=".", help="folder that holds the input tables"
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    args = parser.parse_args(argv)
    if args.name is None:
        print(
            "\n".join(
                f"{name:30}{inspect.getdoc(query).splitlines()[0]}"
                for name, query in queries.items()
            )
        )
        return

    configure_logging()
    result_df = queries[args.name](
        build_session(f"rulesieve {args.name}"), args.data_dir
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
