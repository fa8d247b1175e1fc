"""Build the aggregate tables used by the dashboard pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from chicane.functions.numbers import decade_of
from chicane.operators import measures
from chicane.operators.facts import flag_results, mark_champions, add_qualifying_seconds
from chicane.operators.measures import BLANK_LABEL, MEASURES, slice_measures
from chicane.operators.ranking import rank_within_groups
from chicane.operators.skew import with_group_aggregates
from chicane.sources.files import written

ALL_LABEL = "(all)"

# Sketches hold 2^14 hashes: exact below that cardinality, with a 0.8% standard error above it.
_SKETCH_BITS = 14


def measures_by_driver_season(
    results: DataFrame,
    qualifying: DataFrame,
    pit_stops: DataFrame,
    standings: DataFrame,
) -> DataFrame:
    """Compute all measures per driver and season from staged facts, without dimension joins."""
    facts = {
        measures.RESULTS: flag_results(results),
        measures.QUALIFYING: add_qualifying_seconds(qualifying),
        measures.PIT_STOPS: pit_stops,
        measures.STANDINGS: mark_champions(standings),
    }
    aggregated = slice_measures(facts, list(MEASURES), by=["driver_id", "season_year"])
    return aggregated.filter("driver_id IS NOT NULL")


def leaderboard_by_era(star_schema: Mapping[str, DataFrame]) -> DataFrame:
    """Total titles, wins, podiums and points per era for ``dim_driver`` drivers, ranked by wins."""
    totals = slice_measures(
        star_schema,
        ["championships", "wins", "podiums", "points"],
        by=["dim_season.era", "driver_key"],
    )
    driver_totals = totals.join(star_schema["dim_driver"], "driver_key").selectExpr(
        "era",
        "driver_id",
        "full_name",
        "championships AS titles",
        "wins",
        "podiums",
        "points",
    )
    return rank_within_groups(driver_totals, ["era"], [desc("wins"), "driver_id"])


def constructor_wins_by_season(results: DataFrame) -> DataFrame:
    """Count first-place results per constructor and season, with their share of the season total."""
    grouped = results.groupBy("season_year", "constructor_id")
    wins = written(grouped.agg(expr("count_if(finish_position = 1) AS wins")))
    season_wins = expr("sum(wins) AS season_wins")
    return with_group_aggregates(
        wins, ["season_year"], ["constructor_id"], season_wins
    ).selectExpr(
        "season_year",
        "constructor_id",
        "wins",
        "try_divide(wins, season_wins) AS win_share",
    )


def circuit_race_counts(circuits: DataFrame, races: DataFrame) -> DataFrame:
    """Return each circuit's coordinates and its number of races on the calendar."""
    return circuits.join(
        races.groupBy("circuit_key").count(), "circuit_key", "left"
    ).selectExpr(
        "circuit_id",
        "circuit_name",
        "country",
        "latitude",
        "longitude",
        "coalesce(count, 0) AS races_held",
    )


def season_results_matrix(results: DataFrame) -> DataFrame:
    """Return one row per season and driver, with arrays of rounds entered and finishing positions."""
    return (
        results.groupBy("season_year", "driver_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(round_number, finish_position))) AS cells"
            ),
            expr("sum(points) AS points"),
        )
        .selectExpr(
            "season_year",
            "driver_id",
            "cells.round_number AS rounds",
            "cells.finish_position AS positions",
            "points",
        )
    )


def season_results_wide(
    results: DataFrame, season: int, rounds: Sequence[int]
) -> DataFrame:
    """Pivot a season's finishing positions to one row per driver and one column per given round."""
    filtered = results.filter(
        (col("season_year") == season) & col("round_number").isin(*rounds)
    )
    return (
        filtered.groupBy("season_year", "driver_id")
        .pivot("round_number", list(rounds))
        .agg(F.min("finish_position"))
        .withColumnsRenamed({str(number): f"round_{number}" for number in rounds})
    )


def outcomes_by_decade(results: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count entries, retirements and drivers by decade and status group, with all subtotals.

    Results are pre-aggregated by decade, status and driver, because the cube replicates each input
    row across its four grouping sets.
    """
    per_driver = results.groupBy(
        decade_of("season_year").cast("string").alias("decade"),
        "status_key",
        "driver_key",
    ).agg(expr("count(*) AS race_entries"), expr("count_if(is_dnf) AS dnfs"))
    cube = (
        per_driver.join(
            statuses.select("status_key", "status_group"), "status_key", "left"
        )
        .fillna(BLANK_LABEL, ["status_group"])
        .cube("decade", "status_group")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'cell', 'decade', 'group', 'total') AS level"
            ),
            expr("sum(race_entries) AS race_entries"),
            expr("sum(dnfs) AS dnfs"),
            expr("count(DISTINCT driver_key) AS drivers"),
        )
    )
    return cube.fillna(ALL_LABEL, ["decade", "status_group"]).selectExpr(
        "level",
        "decade",
        "status_group",
        "race_entries",
        "dnfs",
        "drivers",
        "race_entries / max(race_entries) OVER (PARTITION BY decade) AS entry_share",
    )


def approx_season_counts(raw_results: DataFrame) -> DataFrame:
    """Estimate distinct races, drivers and constructors per season, per decade and overall.

    Sketches are built once per season and merged for the longer periods. A theta sketch depends
    only on the set of values, so duplicates and row order do not affect the estimates.
    """
    value_exprs = {
        "races": "concat_ws('-', season, round)",
        "drivers": "driver_id",
        "constructors": "constructor_id",
    }
    # Hash the values first, because theta sketches ignore empty strings.
    sketch_template = "theta_sketch_agg(xxhash64({value}), {bits}) AS {name}"
    merge_template = "theta_sketch_estimate(theta_union_agg({name}, {bits})) AS {name}"
    periods_expr = (
        "stack(3, 'season', season, 'decade', decade, 'all', 0L) AS (level, period)"
    )
    return (
        raw_results.groupBy("season")
        .agg(
            expr("count(*) AS result_rows"),
            *(
                expr(
                    sketch_template.format(
                        name=n, value=value_exprs[n], bits=_SKETCH_BITS
                    )
                )
                for n in value_exprs
            ),
        )
        .withColumn("decade", decade_of("season"))
        .selectExpr(periods_expr, "*")
        .groupBy("level", "period")
        .agg(
            expr("sum(result_rows) AS result_rows"),
            *(
                expr(merge_template.format(name=name, bits=_SKETCH_BITS))
                for name in value_exprs
            ),
        )
    )
