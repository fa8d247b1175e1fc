"""Queries for session classifications, lap times and tyres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chicane.operators import classification, laps, pace, qualifying, tyres
from chicane.sources.tables import read_table, read_tables

_RACE_WEEKEND_TABLES = ("race_sessions", "session_results", "laps")


def _read_top_finishers(spark: SparkSession, data_dir: str, top_n: int) -> DataFrame:
    return classification.top_finishers(
        read_table(spark, data_dir, "session_results"), top_n
    )


def race_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's drivers in official finishing order."""
    return classification.race_classification(
        read_table(spark, data_dir, "session_results")
    )


def positions_gained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions each driver gained or lost from the starting grid to the finish."""
    return classification.positions_gained(
        read_table(spark, data_dir, "session_results")
    )


def quick_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return laps within 107% of the driver's best, flagging those within 107% of the session best."""
    return laps.quick_laps_with_session_flag(read_table(spark, data_dir, "laps"))


def fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's fastest lap, ranked within each session."""
    return laps.fastest_laps(read_table(spark, data_dir, "laps"))


def lap_time_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quick laps of each session's top five finishers."""
    drivers = _read_top_finishers(spark, data_dir, 5)
    return pace.lap_time_evolution(read_table(spark, data_dir, "laps"), drivers)


def tyre_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tyres used on each lap by each session's top ten finishers."""
    drivers = _read_top_finishers(spark, data_dir, 10)
    return tyres.tyre_strategy(read_table(spark, data_dir, "laps"), drivers)


def qualifying_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each qualifier's gap to pole."""
    return qualifying.qualifying_gaps(
        *read_tables(spark, data_dir, *_RACE_WEEKEND_TABLES)
    )


def sector_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-sector gaps among the ten fastest qualifiers."""
    return qualifying.sector_gaps(*read_tables(spark, data_dir, *_RACE_WEEKEND_TABLES))


def pace_across_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median pace of each race's top two finishers across the weekend's sessions."""
    inputs = read_tables(spark, data_dir, "race_sessions", "laps")
    return pace.pace_across_sessions(*inputs, _read_top_finishers(spark, data_dir, 2))


def race_pace_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the quick laps of each session's top ten finishers."""
    drivers = _read_top_finishers(spark, data_dir, 10)
    return pace.race_pace_distribution(read_table(spark, data_dir, "laps"), drivers)


def approx_pace_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate race pace quartiles per driver and year."""
    return pace.approx_pace_quartiles(
        *read_tables(spark, data_dir, "race_sessions", "laps")
    )


def tyre_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time lost per lap of tyre age, by session and compound."""
    return tyres.tyre_degradation(
        tyres.degradation_lines(read_table(spark, data_dir, "laps"))
    )


def tyre_degradation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50 points along the fitted degradation line for each session and compound."""
    fitted_lines = tyres.degradation_lines(read_table(spark, data_dir, "laps"))
    return tyres.tyre_degradation_curve(fitted_lines)


def fuel_corrected_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate degradation per compound and year, controlling for fuel burn, driver and track."""
    return tyres.fuel_corrected_degradation(
        *read_tables(spark, data_dir, "race_sessions", "laps")
    )
