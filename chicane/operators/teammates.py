"""Compare drivers across history through their teammates, who drive the same car.

A *team-race* (the ``garage`` column) is one constructor's entries in one race. Keying on it rather
than on the constructor alone distributes even the largest team evenly across partitions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from chicane.operators.frames import union_all
from chicane.operators.sieve import build_bitmap, hash_columns, probe_bitmap
from chicane.operators.skew import (
    measure_lookup,
    explode_salts,
    lookup_join,
    assign_salt,
    salt_bucket_count,
    repeated_join_hint,
    skew_join,
)
from chicane.operators.staging import RACE
from chicane.sources.files import MeasuredRows, materialize_with_metric, written

TEAM_RACE_KEY = [*RACE, "constructor_id"]
DRIVER_PAIR_KEY = ["driver_a", "driver_b"]

_DRIVER_JOIN_KEY = ["number", "number_part"]
_RIVAL_JOIN_KEY = ["rival", "rival_part"]
_LEVELS_PER_UNION = 32
_LARGE_TEAM_THRESHOLD = 1000


def _pair_teammates(entries: DataFrame, value: str) -> DataFrame:
    """Self-join entries into one row per teammate pair and race.

    ``driver_a`` has the lower id. Columns ``a`` and ``b`` hold each driver's ``value``.
    """
    entries = written(entries)
    left = entries.selectExpr(*TEAM_RACE_KEY, "driver_id AS driver_a", f"{value} AS a")
    right = entries.selectExpr(*TEAM_RACE_KEY, "driver_id AS driver_b", f"{value} AS b")
    joined = skew_join(
        left, right, TEAM_RACE_KEY, ["driver_a"], weight=_LARGE_TEAM_THRESHOLD
    )
    return joined.filter("driver_a < driver_b")


def teammate_qualifying_history(qualifying: DataFrame) -> DataFrame:
    """Return the qualifying head-to-head record and median gap for each teammate pair."""
    entries = (
        qualifying.groupBy(*TEAM_RACE_KEY, "driver_id")
        .agg(expr("rint(1000 * round(min(best_qualifying_seconds), 3)) AS best_ms"))
        .filter("best_ms IS NOT NULL")
    )
    return (
        _pair_teammates(entries, "best_ms")
        .groupBy(*DRIVER_PAIR_KEY)
        .agg(
            expr("count(*) AS duels"),
            expr("count_if(a < b) AS a_faster"),
            expr("count_if(b < a) AS b_faster"),
            expr("median(a - b) / 1000 AS median_gap_s"),
            expr("min(season_year) AS first_season"),
            expr("max(season_year) AS last_season"),
        )
    )


def _aggregate_head_to_head(results: DataFrame) -> DataFrame:
    """Aggregate race head-to-heads per ordered teammate pair. ``won`` counts ``driver_a`` wins."""
    both_directions_sql = (
        "stack(2, driver_a, driver_b, won, driver_b, driver_a, duels - won)"
    )
    return (
        _pair_teammates(results, "finish_position")
        .filter("a <> b")
        .groupBy(*DRIVER_PAIR_KEY)
        .agg(expr("count(*) AS duels"), expr("count_if(a < b) AS won"))
        .selectExpr(f"{both_directions_sql} AS (driver_a, driver_b, won)", "duels")
    )


def _index_and_salt_pairs(pairs: DataFrame, drivers: MeasuredRows) -> DataFrame:
    """Replace each driver id in ``pairs`` with the driver's numeric index and a salt."""
    for id_col, index_col in zip(DRIVER_PAIR_KEY, ("number", "rival")):
        lookup = drivers.select(
            f"driver_id AS {id_col}", f"number AS {index_col}", "_parts AS parts"
        )
        joined = lookup_join(
            pairs, lookup, [id_col], DRIVER_PAIR_KEY
        ).withColumnRenamed("parts", "_parts")
        pairs = joined.withColumn(
            f"{index_col}_part", assign_salt(DRIVER_PAIR_KEY)
        ).drop("_parts")
    return pairs.drop(*DRIVER_PAIR_KEY, "won")


def teammate_strength_ratings(results: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit Bradley-Terry strengths to teammates' head-to-head race results.

    Uses the minorise-maximise update of Hunter (2004). A prior of one win and one loss against an
    opponent of strength 1 anchors the scale and keeps every strength positive.

    Each iteration joins the current strengths to the pairs and aggregates by driver, so no task
    has to hold all of a driver's opponents. Drivers are indexed and hot keys are salted up front,
    so an iteration shuffles only a few numbers per pair.
    """
    pairs = written(_aggregate_head_to_head(results))
    totals = [expr("sum(duels) AS duels"), expr("sum(won) AS duels_won")]
    drivers = materialize_with_metric(
        pairs.groupBy(expr("driver_a AS driver_id"))
        .agg(*totals, salt_bucket_count(pairs))
        .withColumn("number", monotonically_increasing_id())
    )
    pairs = written(_index_and_salt_pairs(pairs, drivers))
    join_hint = repeated_join_hint(drivers, len(DRIVER_PAIR_KEY) * iterations)
    static_columns = ["number", "_parts", "duels_won"]
    update_sql = "(duels_won + 1) / (2 / (max(strength) + 1) + sum(duels / (strength + opposed)))"
    ratings = drivers.rows.selectExpr(*static_columns, "1D AS strength")
    for _ in range(iterations):
        salted = ratings.withColumn("number_part", explode_salts())
        rivals = salted.select("number", "number_part", "strength").toDF(
            *_RIVAL_JOIN_KEY, "opposed"
        )
        joined = pairs.join(rivals.hint(join_hint), _RIVAL_JOIN_KEY).join(
            salted.hint(join_hint), _DRIVER_JOIN_KEY
        )
        ratings = written(
            joined.groupBy(*static_columns).agg(expr(f"{update_sql} AS strength"))
        )
    joined = drivers.rows.join(
        ratings.select("number", "strength").hint(join_hint), "number"
    )
    return joined.select("driver_id", "duels", "duels_won", "strength")


def _build_lineups(entries: DataFrame) -> DataFrame:
    """Return (``line_up``, ``driver_id``) rows that connect the same drivers as the team-races.

    Two-driver team-races are deduplicated to one lineup per pair. Each larger team-race is its own
    lineup. Single-driver team-races connect no drivers and are dropped.
    """
    lineups = written(
        entries.dropna(subset=[*TEAM_RACE_KEY, "driver_id"])
        .groupBy(*TEAM_RACE_KEY)
        .agg(
            expr("min(driver_id) AS driver_a"),
            expr("max(driver_id) AS driver_b"),
            expr("count(*) > 2 AS larger"),
        )
        .filter("driver_a < driver_b")
        .selectExpr(
            *DRIVER_PAIR_KEY,
            f"IF(larger, struct({', '.join(TEAM_RACE_KEY)}), NULL) AS garage",
        )
        .distinct()
        .withColumn("line_up", monotonically_increasing_id())
    )
    explode_pair_sql = "explode(array(driver_a, driver_b)) AS driver_id"
    pair_members = lineups.filter("garage IS NULL").selectExpr(
        "line_up", explode_pair_sql
    )
    large_lineups = measure_lookup(
        lineups.filter("garage IS NOT NULL").select("line_up", "garage.*")
    )
    probed = probe_bitmap(
        entries,
        TEAM_RACE_KEY,
        build_bitmap(hash_columns(large_lineups.rows, TEAM_RACE_KEY)),
        "_larger",
    )
    large_lineup_members = lookup_join(
        probed.filter("_larger"), large_lineups, TEAM_RACE_KEY, ["driver_id"]
    )
    return pair_members.unionByName(large_lineup_members.select(*pair_members.columns))


def teammate_links_to_champion(results: DataFrame, standings: DataFrame) -> DataFrame:
    """Return each driver's nearest champion and their distance in teammate links.

    Runs a multi-source breadth-first search from all champions until the frontier is empty. It
    traverses the bipartite graph of drivers and lineups, so a large team-race is never expanded
    into pairs and no step rescans the results. The graph is undirected, so a revisited driver can
    only be in one of the last two levels.
    """
    entries = written(results.select(*TEAM_RACE_KEY, "driver_id"))
    drivers = written(entries.select("driver_id").distinct())
    members = written(_build_lineups(entries))
    champions = drivers.join(
        standings.filter("championship_position = 1"), "driver_id", "left_semi"
    )
    nearest_champion = expr("min(nearest_champion) AS nearest_champion")
    frontier = materialize_with_metric(
        champions.selectExpr("*", "0 AS links", "driver_id AS nearest_champion")
    )
    levels = [frontier.rows]
    for level in count(1):
        if not frontier.size:
            break
        reached = lookup_join(members, frontier, ["driver_id"], ["line_up"])
        lineups = materialize_with_metric(
            reached.groupBy("line_up").agg(nearest_champion)
        )
        neighbours = lookup_join(members, lineups, ["line_up"], ["driver_id"])
        frontier = materialize_with_metric(
            union_all([*levels[-2:], neighbours.withColumn("links", lit(level))])
            .groupBy("driver_id")
            .agg(expr("min(links) AS links"), nearest_champion)
            .filter(f"links = {level}")
        )
        levels.append(frontier.rows)
        if len(levels) > _LEVELS_PER_UNION:
            levels[:-2] = [written(union_all(levels[:-2]).hint("rebalance"))]
    return drivers.join(union_all(levels), "driver_id", "left")
