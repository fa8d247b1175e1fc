"""Command-line interface with one subcommand per job.

The exit status is 0 on success, 1 if a data quality check or a step failed and 2 for invalid
arguments.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chicane.cli import analysis, live, warehouse
from chicane.plans.warehouse import ChecksFailed
from chicane.session import build_session

log = logging.getLogger("chicane")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chicane", description="Motorsport analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that Spark is set to"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command_module in (warehouse, analysis, live):
        command_module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        summary_df = args.run(spark or build_session(args.master), args)
    except (ChecksFailed, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1
    if summary_df is not None and args.show:
        summary_df.show(args.show, truncate=40)
    return 0
