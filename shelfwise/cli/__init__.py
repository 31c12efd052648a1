"""Command-line interface: ``shelfwise <area> <job> [options]``."""

import argparse
import logging
from collections.abc import Sequence

from shelfwise.cli import feeds, reports, stock, streams, upkeep
from shelfwise.session import build_session

log = logging.getLogger("shelfwise")

COMMAND_GROUPS = (
    stock.stock,
    upkeep.inventory,
    upkeep.dimensions,
    feeds.text_feeds,
    feeds.dated_feeds,
    streams.stream,
    reports.report,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfwise", description="Retail supply-chain jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="area")
    for group in COMMAND_GROUPS:
        group.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 2 for invalid arguments and 1 if the job's input is missing."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(f"shelfwise {args.title}"), args)
    except FileNotFoundError as error:
        log.error("%s", error)
        return 1
    return 0
