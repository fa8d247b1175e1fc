"""Subcommands that run the streaming jobs on directories of incoming Parquet files."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from chicane.cli.arguments import Subparsers, add_command
from chicane.sources.tables import read_table, stream_table
from chicane.streaming import boards, lap_summaries, results


def _read_input_stream(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    return stream_table(
        spark, f"{args.data}/{name}.parquet", name, args.files_per_batch
    )


def stream_results(spark: SparkSession, args: Namespace) -> None:
    """Update the raw results from a stream of API pages."""
    pages_df = _read_input_stream(spark, args, "api_pages")
    results.stream_results(pages_df, args.out, args.interval).awaitTermination()


def stream_standings(spark: SparkSession, args: Namespace) -> None:
    """Update the drivers' championship standings from a stream of session results."""
    results_df = _read_input_stream(spark, args, "session_results")
    sessions_df = read_table(spark, args.data, "race_sessions")
    boards.stream_driver_standings(
        results_df, sessions_df, args.out, args.interval
    ).awaitTermination()


def stream_best_laps(spark: SparkSession, args: Namespace) -> None:
    """Update each session's best-lap leaderboard from a stream of laps."""
    laps_df = _read_input_stream(spark, args, "laps")
    boards.stream_best_laps(laps_df, args.out, args.interval).awaitTermination()


def stream_lap_summaries(spark: SparkSession, args: Namespace) -> None:
    """Aggregate speed and pedal use per lap from streams of laps and telemetry samples."""
    streams = _read_input_stream(spark, args, "laps"), _read_input_stream(
        spark, args, "car_samples"
    )
    lap_summaries.stream_lap_summaries(
        *streams, args.out, args.interval
    ).awaitTermination()


def add_commands(subparsers: Subparsers) -> None:
    for handler in (
        stream_results,
        stream_standings,
        stream_best_laps,
        stream_lap_summaries,
    ):
        parser = add_command(subparsers, handler)
        parser.add_argument(
            "--data", required=True, help="folder of input tables, each a folder"
        )
        parser.add_argument(
            "--out", required=True, help="folder for the table and its progress"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="by default all new files at once"
        )
        parser.add_argument(
            "--interval",
            help="such as '10 seconds'; without it, stop when nothing new is left",
        )
