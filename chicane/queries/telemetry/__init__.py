"""Car telemetry queries by lap, corner and mini-sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chicane.operators import corners, dominance, positions, telemetry
from chicane.operators.classification import top_finishers
from chicane.operators.laps import fastest_drivers
from chicane.plans.reports import TimingTables, corner_report
from chicane.sources.files import written
from chicane.sources.store import TableStore
from chicane.sources.tables import read_table, read_tables


def _build_lap_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs_df, laps_df, samples_df = read_tables(
        spark, data_dir, "lap_pairs", "laps", "car_samples"
    )
    return corners.compare_laps(
        pairs_df, corners.choose_laps(pairs_df, laps_df).rows, samples_df
    )


def _build_minisector_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    laps_df, samples_df = read_tables(spark, data_dir, "laps", "car_samples")
    return dominance.minisector_traces(fastest_drivers(laps_df), samples_df)


def lap_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car sample with its lap, distance driven and track coordinates."""
    input_dfs = read_tables(spark, data_dir, "laps", "car_samples", "position_samples")
    return positions.lap_telemetry(*input_dfs)


def telemetry_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fastest laps of each session's top two finishers."""
    laps_df, samples_df, results_df = read_tables(
        spark, data_dir, "laps", "car_samples", "session_results"
    )
    return telemetry.telemetry_comparison(
        laps_df, samples_df, top_finishers(results_df, 2)
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate speed quantiles for each session."""
    return telemetry.approx_speed_quantiles(read_table(spark, data_dir, "car_samples"))


def speed_at_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed and elapsed time at each corner of each lap."""
    input_dfs = read_tables(spark, data_dir, "race_sessions", "laps", "car_samples")
    return corners.speed_at_corners(*input_dfs)


def select_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve both sides of each lap pair to the requested lap number or the fastest lap."""
    pairs_df, laps_df = read_tables(spark, data_dir, "lap_pairs", "laps")
    return corners.resolve_pairs(pairs_df, corners.choose_laps(pairs_df, laps_df))


def uncomparable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap pairs whose corner time losses cannot be computed, with the reason."""
    pairs_df, laps_df, sessions_df = read_tables(
        spark, data_dir, "lap_pairs", "laps", "race_sessions"
    )
    selected_laps = corners.choose_laps(pairs_df, laps_df)
    comparisons = corners.compare_laps(
        pairs_df, selected_laps.rows, read_table(spark, data_dir, "car_samples")
    )
    return corners.uncomparable_pairs(pairs_df, selected_laps, comparisons, sessions_df)


def delta_time_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparison lap's time delta to the reference lap by distance, for each pair."""
    return corners.delta_time_trace(_build_lap_comparisons(spark, data_dir)).drop(
        "session_id"
    )


def corner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each lap pair's reference lap into one segment per corner."""
    sessions_df = read_table(spark, data_dir, "race_sessions")
    return corners.corner_segments(
        _build_lap_comparisons(spark, data_dir), sessions_df
    ).drop("session_id")


def corner_time_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corner report for all lap pairs and return the time loss per corner."""
    pairs_df = read_table(spark, data_dir, "lap_pairs")
    store = TableStore.scratch(spark, "corners")
    return corner_report(TimingTables.of_folder(spark, data_dir), pairs_df, store).drop(
        "session_id"
    )


def corner_loss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap pair's five worst and two best corners by time loss."""
    sessions_df = read_table(spark, data_dir, "race_sessions")
    losses_df = corners.corner_time_loss(
        _build_lap_comparisons(spark, data_dir), sessions_df
    )
    return corners.corner_loss_ranking(losses_df)


def field_corner_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole field's corner time losses relative to each session's fastest lap."""
    input_dfs = read_tables(spark, data_dir, "race_sessions", "laps", "car_samples")
    return corners.field_corner_losses(*input_dfs)


def minisector_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which of the three fastest drivers is quickest in each of 25 mini-sectors."""
    return dominance.minisector_dominance(_build_minisector_traces(spark, data_dir))


def track_dominance_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's track as line segments, each labelled with its fastest driver."""
    input_dfs = read_tables(spark, data_dir, "race_sessions", "position_samples")
    return dominance.track_dominance_map(
        written(_build_minisector_traces(spark, data_dir)), *input_dfs
    )
