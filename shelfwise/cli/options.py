"""Command registration and shared CLI options."""

from argparse import Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from shelfwise.availability.parameters import Rules, Schedule, day_range
from shelfwise.sources.catalog import Database
from shelfwise.sources.tables import Tables

Job = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict[str, Any]]

_CATALOG_PREFIX = "catalog:"


def required(flag: str, description: str, **kwargs: Any) -> Option:
    return flag, {"help": description, "required": True, **kwargs}


def optional(flag: str, description: str, **kwargs: Any) -> Option:
    return flag, {"help": description, **kwargs}


class CommandGroup:
    """A group of subcommands, each taking its name and help text from its function."""

    def __init__(self, name: str, description: str):
        self._name = name
        self._description = description
        self._jobs: list[tuple[Job, tuple[Option, ...]]] = []

    def command(self, *options: Option) -> Callable[[Job], Job]:
        def register(job: Job) -> Job:
            self._jobs.append((job, options))
            return job

        return register

    def add_to(self, subparsers: Any) -> None:
        group_parser = subparsers.add_parser(
            self._name, help=self._description, description=self._description
        )
        commands = group_parser.add_subparsers(required=True, metavar="job")
        for job, options in self._jobs:
            name = job.__name__.replace("_", "-")
            command_parser = commands.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            command_parser.set_defaults(run=job, title=f"{self._name} {name}")
            for flag, kwargs in options:
                command_parser.add_argument(flag, **kwargs)


INPUT = required("--input", f"folder of input tables, or {_CATALOG_PREFIX}<database>")
OUTPUT = required("--output", "folder to write to")
DATABASE = required(
    "--database", "catalog database of the job's tables; created if absent"
)
DAYS = (
    required("--first-day", "first day key", type=int),
    required("--last-day", "last day key, included", type=int),
)
RULES = (
    required("--min-gap", "a shorter sales gap is always in stock", type=int),
    required("--history-limit", "a longer sales gap gets no row", type=int),
    required(
        "--spike-duration", "days that a spike stays in force after its reset", type=int
    ),
    required(
        "--threshold-factor",
        "part of the threshold that means out of stock",
        type=float,
    ),
)

# The five lookup versions and the anchor day each lag is measured from.
_LAG_ANCHORS = {
    "threshold": "last Saturday",
    "velocity-base": "last Saturday",
    "velocity-current": "last Saturday",
    "spike": "labelled day",
    "reset": "labelled day",
}
SCHEDULE = tuple(
    option
    for name, anchor in _LAG_ANCHORS.items()
    for option in (
        optional(
            f"--{name}-lag",
            f"days by which this version lies before the {anchor}",
            type=int,
        ),
        optional(f"--{name}-day", "one version for all days instead", type=int),
    )
)


def input_tables(spark: SparkSession, args: Namespace) -> Tables:
    if args.input.startswith(_CATALOG_PREFIX):
        return Tables.in_database(spark, args.input.removeprefix(_CATALOG_PREFIX))
    return Tables.in_folder(spark, args.input)


def database(spark: SparkSession, args: Namespace) -> Database:
    return Database.create_if_absent(spark, args.database)


def days(args: Namespace) -> range:
    return day_range(args.first_day, args.last_day)


def schedule(args: Namespace) -> Schedule:
    def get_overrides(suffix: str) -> dict[str, int]:
        names = (f"{name}-{suffix}".replace("-", "_") for name in _LAG_ANCHORS)
        return {
            name: value for name in names if (value := getattr(args, name)) is not None
        }

    return Schedule(**get_overrides("lag"), pinned=get_overrides("day"))


def rules(args: Namespace) -> Rules:
    return Rules(
        min_gap=args.min_gap,
        history_limit=args.history_limit,
        spike_duration=args.spike_duration,
        threshold_factor=args.threshold_factor,
    )
