"""Session reports. Each report writes the tables for its charts and returns a summary.

A store holds one run of one report, covering any number of sessions; the next run overwrites it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chicane.operators import (
    corners,
    dominance,
    headlines,
    pace,
    qualifying,
    teammate_corners,
    telemetry,
    tyres,
)
from chicane.operators.classification import (
    join_sessions,
    rank_named_drivers,
    positions_gained,
    race_classification,
    filter_sessions_by_type,
    top_finishers,
)
from chicane.operators.laps import CAR_KEY, fastest_drivers, personal_best_laps
from chicane.plans.parallel import map_parallel, run_parallel
from chicane.sources.files import written
from chicane.sources.store import TableStore
from chicane.sources.tables import read_tables

log = logging.getLogger(__name__)

UNCOMPARABLE_PAIRS = "uncomparable_pairs"
UNCOMPARABLE_TEAMMATES = "uncomparable_teammates"


@dataclass(frozen=True)
class ReportOptions:
    """Driver selection and thresholds for a report.

    ``drivers`` are compared on telemetry, defaulting to the top two finishers, or the three fastest
    drivers for the track dominance map. The lap chart shows ``chart_drivers`` if set, otherwise the
    top ``chart_top`` finishers. Tyre, pace and sector tables cover the ``top`` drivers. A compound
    needs at least ``min_laps`` laps to fit a degradation line.
    """

    drivers: Sequence[str] | None = None
    chart_drivers: Sequence[str] | None = None
    chart_top: int = 5
    top: int = 10
    min_laps: int = tyres.MIN_LAPS
    minisectors: int = dominance.MINISECTOR_COUNT


@dataclass(frozen=True)
class TimingTables:
    """The timing tables for a set of sessions."""

    sessions: DataFrame
    results: DataFrame
    laps: DataFrame
    car_samples: DataFrame
    position_samples: DataFrame

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> TimingTables:
        names = (
            "race_sessions",
            "session_results",
            "laps",
            "car_samples",
            "position_samples",
        )
        return cls(*read_tables(spark, data_dir, *names))

    def only_sessions(self, session_ids: Sequence[int]) -> TimingTables:
        """Filter to the given sessions. The predicate is pushed down to every table's scan."""
        session_filter = col("session_id").isin(list(session_ids))
        return TimingTables(
            *(table.filter(session_filter) for table in vars(self).values())
        )

    def only_events(self, events: Sequence[tuple[int, int]]) -> TimingTables:
        """Filter to the given (year, round) events, which have at most one session of each type."""
        predicate = " OR ".join(
            f"year = {year:d} AND round = {round_number:d}"
            for year, round_number in events
        )
        session_rows = (
            self.sessions.filter(predicate or "false").select("session_id").collect()
        )
        return self.only_sessions([row.session_id for row in session_rows])

    def only_types(self, *session_types: str) -> TimingTables:
        """Filter by session type. Samples stay unfiltered, as they are always joined via laps."""
        sessions = filter_sessions_by_type(self.sessions, *session_types)
        results = join_sessions(self.results, sessions)
        laps = join_sessions(self.laps, sessions)
        return replace(self, sessions=sessions, results=results, laps=laps)

    def two_drivers(self, drivers: Sequence[str] | None) -> DataFrame:
        """Return the two drivers to compare per session, defaulting to the top two finishers."""
        if drivers is None:
            return top_finishers(self.results, 2)
        if len(drivers) != 2:
            raise ValueError("Name exactly two drivers to compare.")
        return rank_named_drivers(self.sessions, drivers)

    def lap_chart(self, options: ReportOptions) -> DataFrame:
        if options.chart_drivers is None:
            selected_drivers = top_finishers(self.results, options.chart_top)
        else:
            selected_drivers = rank_named_drivers(self.sessions, options.chart_drivers)
        return pace.lap_time_evolution(self.laps, selected_drivers)

    def tyre_chart(self, options: ReportOptions) -> DataFrame:
        return tyres.tyre_strategy(self.laps, top_finishers(self.results, options.top))


def _write_tables(
    store: TableStore, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and write the tables in parallel, and return them as read back from the store."""
    return map_parallel(
        store.spark, builders, lambda name: store.keep(name, builders[name]())
    )


def race_report(
    timing: TimingTables, store: TableStore, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Report classification, lap times, tyres and a telemetry comparison per race and sprint."""
    races = timing.only_types("R", "S")
    results = races.results
    laps = races.laps
    driver_pair = races.two_drivers(options.drivers)
    stored = _write_tables(
        store,
        telemetry_comparison=lambda: telemetry.telemetry_comparison(
            laps, races.car_samples, driver_pair
        ),
        lap_time_evolution=lambda: races.lap_chart(options),
        tyre_strategy=lambda: races.tyre_chart(options),
        compared_laps=lambda: telemetry.head_to_head_laps(laps, driver_pair),
        race_classification=lambda: race_classification(results),
    )
    return headlines.race_headline(
        races.sessions,
        stored["race_classification"],
        driver_pair,
        stored["compared_laps"],
        counted={
            "evolution_rows": stored["lap_time_evolution"],
            "strategy_rows": stored["tyre_strategy"],
            "telemetry_rows": stored["telemetry_comparison"],
        },
    )


def weekend_report(
    timing: TimingTables, store: TableStore, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Report on the qualifying, sprint and race sessions of every weekend.

    Every row is keyed by session, so sprint rows never overwrite race rows.
    """
    sessions = timing.sessions
    weekend_tables = (sessions, timing.results, timing.laps)
    races_and_sprints = timing.only_types("R", "S")
    races = timing.only_types("R")
    laps = races.laps
    driver_pair = races.two_drivers(options.drivers)
    stored = _write_tables(
        store,
        telemetry_comparison=lambda: telemetry.telemetry_comparison(
            laps, races.car_samples, driver_pair
        ),
        pace_across_sessions=lambda: pace.pace_across_sessions(
            sessions, timing.laps, driver_pair
        ),
        qualifying_gaps=lambda: qualifying.qualifying_gaps(*weekend_tables),
        sector_gaps=lambda: qualifying.sector_gaps(*weekend_tables, options.top),
        lap_time_evolution=lambda: races_and_sprints.lap_chart(options),
        tyre_strategy=lambda: races.tyre_chart(options),
        race_classification=lambda: race_classification(races_and_sprints.results),
        positions_gained=lambda: positions_gained(races.results),
    )
    return headlines.weekend_headline(
        sessions,
        stored["race_classification"],
        stored["qualifying_gaps"],
        stored["positions_gained"],
    )


def session_report(
    timing: TimingTables, store: TableStore, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Report race pace, tyre degradation and track dominance for every session.

    The dominance map compares the selected drivers (by default the three fastest), using the first
    driver's lap as the reference.
    """
    laps, sessions = timing.laps, timing.sessions
    if options.drivers is None:
        best_laps = fastest_drivers(laps)
    else:
        best_laps = personal_best_laps(laps).join(
            rank_named_drivers(sessions, options.drivers), CAR_KEY
        )
    base_tables = _write_tables(
        store,
        minisector_traces=lambda: dominance.minisector_traces(
            best_laps, timing.car_samples, options.minisectors
        ),
        degradation_lines=lambda: tyres.degradation_lines(laps, options.min_laps),
        race_pace_distribution=lambda: pace.race_pace_distribution(
            laps, top_finishers(timing.results, options.top)
        ),
    )
    traces = base_tables["minisector_traces"]
    fitted_lines = base_tables["degradation_lines"]
    derived_tables = _write_tables(
        store,
        track_dominance_map=lambda: dominance.track_dominance_map(
            traces, sessions, timing.position_samples
        ),
        minisector_dominance=lambda: dominance.minisector_dominance(traces),
        tyre_degradation=lambda: tyres.tyre_degradation(fitted_lines),
        tyre_degradation_curve=lambda: tyres.tyre_degradation_curve(fitted_lines),
    )
    return headlines.session_headline(
        laps,
        base_tables["race_pace_distribution"],
        derived_tables["tyre_degradation"],
        derived_tables["minisector_dominance"],
    )


def _record_failed_pairs(store: TableStore, name: str, failed_pairs: DataFrame) -> None:
    if count := store.keep(name, failed_pairs).count():
        log.warning("%d pairs were not compared; see %s", count, store.path(name))


def corner_report(
    timing: TimingTables, pairs: DataFrame, store: TableStore
) -> DataFrame:
    """Write each pair's delta trace, corner time losses and loss ranking, and return the losses.

    Pairs that cannot be compared are written to ``uncomparable_pairs`` with the reason.
    """
    sessions = timing.sessions
    selected_laps = corners.choose_laps(pairs, timing.laps)
    comparisons = written(
        corners.compare_laps(pairs, selected_laps.rows, timing.car_samples).drop(
            "speed"
        )
    )

    def write_losses() -> DataFrame:
        losses = store.keep(
            "corner_time_loss", corners.corner_time_loss(comparisons, sessions)
        )
        store.replace("corner_loss_ranking", corners.corner_loss_ranking(losses))
        return losses

    def write_trace() -> None:
        store.replace("delta_time_trace", corners.delta_time_trace(comparisons))

    def report_failures() -> None:
        failed_pairs = corners.uncomparable_pairs(
            pairs, selected_laps, comparisons, sessions
        )
        _record_failed_pairs(store, UNCOMPARABLE_PAIRS, failed_pairs)

    return run_parallel(store.spark, write_losses, write_trace, report_failures)[0]


def teammate_report(
    timing: TimingTables,
    store: TableStore,
    years: Sequence[int] | None = None,
    low_speed_limit: float = teammate_corners.LOW_SPEED_LIMIT,
) -> DataFrame:
    """Write teammates' fastest laps and corner time losses, and return their gap by corner type.

    Teammates who cannot be compared are written to ``uncomparable_teammates`` with the reason.
    """
    sessions = timing.sessions.filter("round >= 1")
    if years is not None:
        sessions = sessions.filter(col("year").isin(list(years)))
    lap_pairs = teammate_corners.teammate_laps(sessions, timing.results, timing.laps)
    lap_pairs = store.keep("teammate_laps", lap_pairs)
    comparisons = written(
        teammate_corners.compare_teammates(lap_pairs, timing.car_samples)
    )
    losses = teammate_corners.classify_corner_losses(
        comparisons, sessions, low_speed_limit
    )
    losses = store.keep("teammate_corner_losses", losses)
    failed_pairs = teammate_corners.uncomparable_teammates(
        lap_pairs, comparisons, losses
    )
    _record_failed_pairs(store, UNCOMPARABLE_TEAMMATES, failed_pairs)
    return teammate_corners.losses_by_corner_type(losses)
