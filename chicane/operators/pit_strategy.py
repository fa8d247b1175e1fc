"""Race outcomes by pit stop strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chicane.operators.skew import skew_join
from chicane.operators.staging import RACE


def pit_strategy_outcomes(
    results: DataFrame, pit_stops: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Aggregate finishers, wins, places gained and pit time by circuit and number of stops.

    Only races with pit stop data are included, so zero stops is not confused with missing data.
    A car's pit time is null if any of its stops has no duration.
    """
    entry_key = [*RACE, "driver_key"]
    strategies = (
        pit_stops.filter("stop_number IS NOT NULL")
        .groupBy(*entry_key, "stop_number")
        .agg(expr("max(duration_seconds) AS seconds"))
        .groupBy(*entry_key)
        .agg(
            expr("count(*) AS stops"),
            expr("IF(count(seconds) = count(*), sum(seconds), NULL) AS pit_time_s"),
        )
    )
    races_with_stops = pit_stops.select(*RACE).distinct()
    return (
        skew_join(results.filter("NOT is_dnf"), races_with_stops, RACE, ["driver_key"])
        .join(strategies, entry_key, "left")
        .join(circuits.select("circuit_key", "circuit_id"), "circuit_key")
        .groupBy("circuit_id", expr("coalesce(stops, 0) AS stops"))
        .agg(
            expr("count(*) AS finishers"),
            expr("count_if(is_win) AS wins"),
            expr("count_if(is_podium) AS podiums"),
            expr("avg(double(grid_position) - finish_position) AS mean_places_gained"),
            expr("avg(pit_time_s) AS mean_pit_time_s"),
        )
    )
