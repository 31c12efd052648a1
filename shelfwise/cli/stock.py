"""Commands for the out-of-stock jobs. Each job writes its own table in a shared output folder."""

from argparse import Namespace
from dataclasses import fields

from pyspark.sql import SparkSession

from shelfwise.availability import jobs
from shelfwise.availability.parameters import LookupDays, Retailers
from shelfwise.availability.stored import REPORTS, StoredReports
from shelfwise.cli.options import (
    DAYS,
    INPUT,
    RULES,
    SCHEDULE,
    CommandGroup,
    days,
    input_tables,
    optional,
    required,
    rules,
    schedule,
)
from shelfwise.session import job_settings
from shelfwise.sources.scratch import Scratch

stock = CommandGroup("stock", "Detect out-of-stock items and adjust the labels.")


def retailer_list(text: str) -> Retailers:
    return None if text == "all" else [int(key) for key in text.split(",")]


OUTPUT = required("--output", "folder that holds the five tables")
RETAILERS = required(
    "--retailers", "comma-separated retailer keys, or all", type=retailer_list
)
LOOKUP_DAYS = (
    required("--day", "day key to label", type=int),
    required("--threshold-day", "version of the gap thresholds", type=int),
    required("--velocity-base-day", "base day of the velocity ratios", type=int),
    required("--velocity-current-day", "current day of the velocity ratios", type=int),
    required("--spike-day", "snapshot day of the spikes", type=int),
    required("--reset-day", "snapshot day of the resets", type=int),
)


@stock.command(INPUT, OUTPUT, *LOOKUP_DAYS, *RULES, RETAILERS)
def fact(spark: SparkSession, args: Namespace) -> None:
    """Label the stock status of every store and item for one day."""
    tables = input_tables(spark, args)
    output_path = _output_paths(args).fact
    jobs.load_fact(tables, _lookup_days(args), rules(args), args.retailers, output_path)


@stock.command(INPUT, OUTPUT, *DAYS, *RULES, *SCHEDULE, RETAILERS)
def history(spark: SparkSession, args: Namespace) -> None:
    """Backfill the fact table for a range of days, or restate them for selected retailers."""
    tables = input_tables(spark, args)
    output_path = _output_paths(args).fact
    jobs.load_history(
        tables, days(args), rules(args), args.retailers, output_path, schedule(args)
    )


@stock.command(INPUT, OUTPUT, *DAYS, RETAILERS)
def rates(spark: SparkSession, args: Namespace) -> None:
    """Compute in-stock rates per item and cluster from the stored fact table."""
    jobs.load_rates(
        input_tables(spark, args), days(args), args.retailers, _output_paths(args)
    )


@stock.command(OUTPUT, *DAYS, RETAILERS)
def budgets(spark: SparkSession, args: Namespace) -> None:
    """Compute the relabelling budgets from the stored rates."""
    jobs.load_budgets(spark, days(args), args.retailers, _output_paths(args))


@stock.command(INPUT, OUTPUT, *DAYS, RETAILERS)
def adjustments(spark: SparkSession, args: Namespace) -> None:
    """Select the rows to relabel within the stored budgets."""
    jobs.load_adjustments(
        input_tables(spark, args), days(args), args.retailers, _output_paths(args)
    )


@stock.command(OUTPUT, *DAYS)
def adjusted_fact(spark: SparkSession, args: Namespace) -> None:
    """Stage the fact table with its adjustments applied."""
    jobs.load_adjusted_fact(spark, days(args), _output_paths(args))


@stock.command(
    INPUT,
    OUTPUT,
    *LOOKUP_DAYS,
    *RULES,
    RETAILERS,
    required(
        "--run-id", "the same id resumes a stopped run; a new one starts the day afresh"
    ),
    optional(
        "--stop-after",
        "last step to run",
        choices=[f.name for f in fields(jobs.OutputPaths)],
    ),
)
def daily_run(spark: SparkSession, args: Namespace) -> None:
    """Run the five jobs for one day, in order."""
    jobs.run_day(
        input_tables(spark, args),
        _lookup_days(args),
        rules(args),
        args.retailers,
        args.output,
        run_id=args.run_id,
        stop_after=args.stop_after,
    )


@stock.command(
    INPUT,
    OUTPUT,
    *DAYS,
    RETAILERS,
    required("--name", "the report", choices=list(REPORTS)),
    required("--save-to", "new folder for the report, as Parquet"),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Save a report over the stored tables for a range of days."""
    with Scratch(spark) as scratch, job_settings(spark):
        tables = input_tables(spark, args)
        reports = StoredReports(
            tables, _output_paths(args), days(args), args.retailers, scratch
        )
        REPORTS[args.name](reports).write.parquet(args.save_to)


def _lookup_days(args: Namespace) -> LookupDays:
    return LookupDays(
        **{field.name: getattr(args, field.name) for field in fields(LookupDays)}
    )


def _output_paths(args: Namespace) -> jobs.OutputPaths:
    return jobs.OutputPaths.under(args.output)
