"""Commands that run a built-in query or a SQL file and save the result."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from shelfwise.availability import queries as availability
from shelfwise.cli.options import OUTPUT, CommandGroup, optional, required
from shelfwise.dimensions import queries as dimensions
from shelfwise.feeds import queries as feeds
from shelfwise.ingest import queries as ingest
from shelfwise.inventory import queries as inventory
from shelfwise.models import queries as models
from shelfwise.plans.templates import append_extract
from shelfwise.session import job_settings

report = CommandGroup("report", "Save reports, model scores and extracts.")

QUERIES = {
    name: function
    for module in (availability, inventory, dimensions, feeds, ingest, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and [*inspect.signature(function).parameters] == ["spark", "sf_dir"]
}


def parameter(text: str) -> int | str:
    """Parse a canonical integer as an int; keep anything else, such as ``007``, as a string."""
    return (
        int(text)
        if text.removeprefix("-").isdecimal() and str(int(text)) == text
        else text
    )


@report.command(
    required("--name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="NAME"),
    required("--input", "folder of input tables"),
    required("--output", "new folder for the result, as Parquet"),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query over a folder of input tables."""
    with job_settings(spark):
        QUERIES[args.name](spark, args.input).write.parquet(args.output)


@report.command(
    required("--query-file", "SQL over catalog tables, with ? for each parameter"),
    optional(
        "--parameters", "their values, in order", nargs="*", type=parameter, default=[]
    ),
    optional(
        "--partition-by", "columns of the result", nargs="+", default=["process_date"]
    ),
    OUTPUT,
)
def extract(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL file and append its result as one Parquet file per partition."""
    append_extract(
        spark,
        args.query_file,
        args.parameters,
        args.output,
        partition_by=args.partition_by,
    )
