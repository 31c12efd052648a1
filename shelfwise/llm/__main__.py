"""CLI entry point for the corpus operators: ``python -m shelfwise.llm <job> [options]``."""

import argparse
import inspect
from collections.abc import Sequence

from shelfwise.llm import queries
from shelfwise.session import build_session, job_settings

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator on its full input table and write the result."""
    parser = argparse.ArgumentParser("shelfwise.llm", description=main.__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder of corpus tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"shelfwise {args.job}")
    with job_settings(spark):
        JOBS[args.job](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
