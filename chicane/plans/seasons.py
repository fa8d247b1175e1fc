"""Build and save season datasets, and write the season report and the wide tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set, lit, sort_array

from chicane.operators import season
from chicane.operators.dashboard import season_results_wide
from chicane.operators.frames import union_all
from chicane.operators.staging import dedupe_results
from chicane.plans.parallel import map_parallel
from chicane.sources import season_files
from chicane.sources.files import written
from chicane.sources.store import TableStore
from chicane.sources.tables import empty_table

log = logging.getLogger(__name__)

SKIPPED_ROUNDS = "skipped_rounds"

_REPORT_TABLES = {
    "driver_standings": season.driver_standings,
    "constructor_standings": season.constructor_standings,
    "championship_progression": season.championship_progression,
    "teammate_battles": season.teammate_battles,
}


def build_season_datasets(
    sessions: DataFrame,
    session_results: DataFrame,
    output_dir: str,
    years: Sequence[int] | None = None,
    session_types: Sequence[str] = ("R",),
    formats: Sequence[str] = season_files.FORMATS,
) -> DataFrame:
    """Save a dataset for each year and session type that has results. Defaults to all years.

    Returns the rounds skipped for having no results, which are also written to ``output_dir``.
    """
    spark = sessions.sparkSession
    calendar = season.championship_sessions(sessions, session_types, years)
    dataset = season.season_dataset(calendar, session_results)
    store = TableStore(spark, output_dir)

    def write_output(output: str) -> None:
        if output in formats:
            season_files.save_datasets(dataset, output_dir, output)
        elif count := store.keep(
            output, season.skipped_rounds(calendar, session_results)
        ).count():
            log.info("%d rounds have no results yet; see %s", count, store.path(output))

    map_parallel(spark, [*formats, SKIPPED_ROUNDS], write_output)
    return store.read(SKIPPED_ROUNDS)


def season_report(
    store: TableStore,
    rebuild_from: Sequence[DataFrame] | None = None,
    years: Sequence[int] | None = None,
    session_type: str = "R",
) -> DataFrame:
    """Write standings, progression and teammate battles, and return a summary for each year.

    The tables are built from the datasets saved in the store, with string values left as saved. If
    ``rebuild_from`` provides sessions and session results, those datasets are rebuilt first.
    """
    if rebuild_from:
        build_season_datasets(*rebuild_from, store.root, years, [session_type])
    dataset = season_files.read_saved_rows(store.spark, store.root, years, session_type)
    stored = map_parallel(
        store.spark,
        _REPORT_TABLES,
        lambda name: store.keep(name, _REPORT_TABLES[name](dataset)),
    )
    return season.season_headline(
        dataset,
        stored["driver_standings"],
        stored["constructor_standings"],
        stored["teammate_battles"],
    )


def _yearly_table_name(prefix: str, year: int) -> str:
    return f"{prefix}_{year}".replace("-", "minus_")


def export_points_tables(
    dataset: DataFrame, store: TableStore, years: Sequence[int] | None = None
) -> DataFrame:
    """Overwrite ``points_<year>``, with one column per driver, for each year that has results.

    Returns the tables as read back, with each round's drivers and totals as parallel arrays. Only
    each year's driver list is collected, because it determines that table's schema.
    """
    filtered_df = (
        dataset if years is None else dataset.filter(col("year").isin(list(years)))
    )
    totals = written(season.cumulative_points(filtered_df))
    drivers_by_year = dict(
        totals.groupBy("year").agg(sort_array(collect_set("driver"))).collect()
    )

    def export_year(year: int) -> DataFrame:
        wide_df = season.cumulative_points_wide(totals, year, drivers_by_year[year])
        stored_df = store.keep(_yearly_table_name("points", year), wide_df)
        driver_fields = stored_df.schema.fields[1:]
        return stored_df.select(
            lit(year).alias("year"),
            "round",
            lit([field.metadata["driver"] for field in driver_fields]).alias("drivers"),
            array(*(field.name for field in driver_fields)).alias("totals"),
        )

    schema = "year INT, round BIGINT, drivers ARRAY<STRING>, totals ARRAY<DOUBLE>"
    yearly_dfs = map_parallel(store.spark, drivers_by_year, export_year).values()
    return union_all([empty_table(store.spark, schema), *yearly_dfs])


def export_results_matrix(
    raw_results: DataFrame, store: TableStore, year: int, rounds: Sequence[int]
) -> None:
    """Overwrite ``results_<year>`` with each driver's finishing position, pivoted by ``rounds``."""
    results = dedupe_results(raw_results, ["finish_position"])
    store.replace(
        _yearly_table_name("results", year), season_results_wide(results, year, rounds)
    )
