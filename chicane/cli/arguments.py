"""Shared argparse helpers for the subcommand modules."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Subparsers = argparse._SubParsersAction
CommandHandler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def add_command(
    subparsers: Subparsers, handler: CommandHandler
) -> argparse.ArgumentParser:
    """Register a subcommand named after ``handler``, using its docstring as the help text."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def list_of(parse_item: Callable[[str], Item]) -> Callable[[str], list[Item]]:
    """Return an argparse type that parses comma-separated values with ``parse_item``."""

    def comma_separated(text: str) -> list[Item]:
        return [parse_item(part.strip()) for part in text.split(",") if part.strip()]

    return comma_separated
