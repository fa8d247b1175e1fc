"""Subcommands that write the season and session reports."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from chicane.cli.arguments import Subparsers, add_command, list_of
from chicane.operators import season
from chicane.operators.laps import FASTEST
from chicane.operators.teammate_corners import LOW_SPEED_LIMIT
from chicane.plans import reports, seasons
from chicane.sources.schemas import INPUT_SCHEMAS
from chicane.sources.store import TableStore
from chicane.sources.tables import read_table, read_tables


def _parse_event(text: str) -> tuple[int, int]:
    year, round_number = text.split(":")
    return int(year), int(round_number)


def _parse_rounds(text: str) -> tuple[int, list[int]]:
    year, round_numbers = text.split(":")
    return int(year), list_of(int)(round_numbers)


def _parse_lap_pair(text: str) -> tuple[int, str, int | None, str, int | None]:
    session_id, ref_driver, ref_lap, comp_driver, comp_lap = text.split(":")
    ref_lap_number, comp_lap_number = (
        None if lap == FASTEST else int(lap) for lap in (ref_lap, comp_lap)
    )
    return int(session_id), ref_driver, ref_lap_number, comp_driver, comp_lap_number


def _load_timing(spark: SparkSession, args: Namespace) -> reports.TimingTables:
    timing = reports.TimingTables.of_folder(spark, args.data)
    if args.events:
        timing = timing.only_events(args.events)
    return timing.only_sessions(args.sessions) if args.sessions else timing


def _build_report_options(args: Namespace) -> reports.ReportOptions:
    overrides = {
        field.name: getattr(args, field.name, None)
        for field in fields(reports.ReportOptions)
    }
    return reports.ReportOptions(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def season_dataset(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save season datasets as Parquet and CSV, and show the rounds without results."""
    inputs = read_tables(spark, args.data, "race_sessions", "session_results")
    return seasons.build_season_datasets(
        *inputs, args.out, args.years, [args.session_type]
    )


def season_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write standings, points progression and teammate head-to-heads, and show the leaders."""
    inputs = args.data and read_tables(
        spark, args.data, "race_sessions", "session_results"
    )
    return seasons.season_report(
        TableStore(spark, args.out), inputs, args.years, args.session_type
    )


def wide_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write cumulative points pivoted by driver, and optionally the results matrix."""
    store = TableStore(spark, args.out)
    if args.matrix:
        raw_results_df = read_table(spark, args.data, "raw_results")
        seasons.export_results_matrix(raw_results_df, store, *args.matrix)
    sessions_df, results_df = read_tables(
        spark, args.data, "race_sessions", "session_results"
    )
    calendar_df = season.championship_sessions(sessions_df, [args.session_type])
    return seasons.export_points_tables(
        season.season_dataset(calendar_df, results_df), store, args.years
    )


def race_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write classification, lap times, tyres and a telemetry comparison for races and sprints."""
    return reports.race_report(
        _load_timing(spark, args),
        TableStore(spark, args.out),
        _build_report_options(args),
    )


def weekend_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the overview of qualifying, sprint and race for whole weekends."""
    return reports.weekend_report(
        _load_timing(spark, args),
        TableStore(spark, args.out),
        _build_report_options(args),
    )


def session_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write race pace, tyre degradation and track dominance."""
    return reports.session_report(
        _load_timing(spark, args),
        TableStore(spark, args.out),
        _build_report_options(args),
    )


def corner_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare pairs of laps and write the time gained or lost at each corner."""
    timing = reports.TimingTables.of_folder(spark, args.data)
    if args.pairs:
        pair_rows = [
            (pair_id, *pair) for pair_id, pair in enumerate(args.pairs, start=1)
        ]
        pairs_df = spark.createDataFrame(pair_rows, INPUT_SCHEMAS["lap_pairs"])
        timing = timing.only_sessions([session_id for session_id, *_ in args.pairs])
    else:
        pairs_df = read_table(spark, args.data, "lap_pairs")
    return reports.corner_report(timing, pairs_df, TableStore(spark, args.out))


def teammate_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare teammates' fastest laps, and show their gap in slow and in fast corners."""
    timing = reports.TimingTables.of_folder(spark, args.data)
    store = TableStore(spark, args.out)
    return reports.teammate_report(timing, store, args.years, args.low_speed_limit)


def add_commands(subparsers: Subparsers) -> None:
    season_handlers = (season_dataset, season_report, wide_tables)
    session_handlers = (race_report, weekend_report, session_report)
    parsers = {
        handler: add_command(subparsers, handler)
        for handler in (
            *season_handlers,
            *session_handlers,
            corner_report,
            teammate_report,
        )
    }
    for handler, parser in parsers.items():
        is_data_optional = handler is season_report
        help_suffix = (
            "; without it the saved datasets are used" if is_data_optional else ""
        )
        parser.add_argument(
            "--data",
            required=not is_data_optional,
            help=f"folder of input tables{help_suffix}",
        )
        parser.add_argument(
            "--out", required=True, help="folder for the tables written"
        )
    for handler in (*season_handlers, teammate_report):
        parsers[handler].add_argument(
            "--years", type=list_of(int), help="by default all"
        )
    for handler in season_handlers:
        parsers[handler].add_argument(
            "--session-type", default="R", help="R (the default) or S"
        )
    for handler in session_handlers:
        parsers[handler].add_argument(
            "--sessions", type=list_of(int), help="session ids"
        )
        parsers[handler].add_argument(
            "--events", type=list_of(_parse_event), help="such as 2026:7,2026:8"
        )
        parsers[handler].add_argument(
            "--drivers", type=list_of(str), help="the drivers to compare"
        )
        parsers[handler].add_argument(
            "--top", type=int, help="drivers in tyre, pace and sector tables"
        )
    for handler in (race_report, weekend_report):
        chart_group = parsers[handler].add_mutually_exclusive_group()
        chart_group.add_argument(
            "--chart-drivers", type=list_of(str), help="the lap chart's drivers"
        )
        chart_group.add_argument(
            "--chart-top", type=int, help="how many finishers the lap chart shows"
        )
    session_parser = parsers[session_report]
    session_parser.add_argument(
        "--min-laps", type=int, help="laps that a compound needs for a wear line"
    )
    session_parser.add_argument(
        "--minisectors", type=int, help="how many parts the track is cut into"
    )
    parsers[wide_tables].add_argument(
        "--matrix",
        type=_parse_rounds,
        metavar="SEASON:ROUNDS",
        help="such as 1999:1,2,3",
    )
    parsers[teammate_report].add_argument(
        "--low-speed-limit",
        type=float,
        default=LOW_SPEED_LIMIT,
        help="in km/h at the corner",
    )
    parsers[corner_report].add_argument(
        "--pairs",
        type=list_of(_parse_lap_pair),
        help="each SESSION:DRIVER:LAP:DRIVER:LAP, the benchmark first, a lap being a number or"
        " 'fastest'; by default the lap_pairs table",
    )
