"""Dashboard measures, evaluated under any grouping and filter on the dimensions.

Filters and groupings propagate one way, from a dimension to its related facts. Each fact is
pre-aggregated by foreign key before joining a dimension, and facts are never joined to each other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from chicane.operators.frames import union_all

BLANK_LABEL = "(blank)"

RESULTS = "fct_race_results"
QUALIFYING = "fct_qualifying"
PIT_STOPS = "fct_pit_stops"
STANDINGS = "fct_driver_standings"

# The dimensions related to each fact. Facts related to dim_race join dim_season through it.
RELATED_DIMENSIONS = {
    RESULTS: (
        "dim_race",
        "dim_season",
        "dim_driver",
        "dim_constructor",
        "dim_circuit",
        "dim_status",
    ),
    QUALIFYING: ("dim_race", "dim_season", "dim_driver"),
    PIT_STOPS: ("dim_race", "dim_season", "dim_driver"),
    STANDINGS: ("dim_season", "dim_driver"),
}

# Maps each base aggregate to its row-level expression and its aggregate function.
_BASE_AGGREGATES = {
    "_entries": ("1", "sum"),
    "_wins": ("int(is_win IS TRUE)", "sum"),
    "_podiums": ("int(is_podium IS TRUE)", "sum"),
    "_poles": ("int(is_pole IS TRUE)", "sum"),
    "_points": ("points", "sum"),
    "_dnfs": ("int(is_dnf)", "sum"),
    "_titles": ("int(is_champion IS TRUE)", "sum"),
    "_pit_seconds": ("duration_seconds", "sum"),
    "_timed_stops": ("int(duration_seconds IS NOT NULL)", "sum"),
    "_best_time": ("best_qualifying_seconds", "min"),
}


@dataclass(frozen=True)
class Measure:
    """A ``formula`` over one fact's base aggregates (``totals``). Null counts default to 0."""

    fact: str
    totals: tuple[str, ...]
    formula: str = "sum({0})"
    is_count: bool = False


_RATIO_FORMULA = "try_divide(sum({0}), sum({1}))"

MEASURES = {
    "race_entries": Measure(RESULTS, ("_entries",), is_count=True),
    "wins": Measure(RESULTS, ("_wins",), is_count=True),
    "podiums": Measure(RESULTS, ("_podiums",), is_count=True),
    "poles": Measure(RESULTS, ("_poles",), is_count=True),
    "points": Measure(RESULTS, ("_points",)),
    "dnfs": Measure(RESULTS, ("_dnfs",), is_count=True),
    "win_rate": Measure(RESULTS, ("_wins", "_entries"), _RATIO_FORMULA),
    "finish_rate": Measure(
        RESULTS, ("_dnfs", "_entries"), "try_divide(sum({1} - {0}), sum({1}))"
    ),
    "championships": Measure(STANDINGS, ("_titles",), is_count=True),
    "avg_pit_stop_s": Measure(
        PIT_STOPS, ("_pit_seconds", "_timed_stops"), _RATIO_FORMULA
    ),
    "pole_time_s": Measure(QUALIFYING, ("_best_time",), "min({0})"),
}


def _dimension_of(attribute: str) -> str:
    return attribute.rpartition(".")[0]


def _column_of(attribute: str) -> str:
    return attribute.rpartition(".")[2]


def _applicable_attributes(fact: str, by: Sequence[str]) -> tuple[str, ...]:
    return tuple(
        a
        for a in by
        if not _dimension_of(a) or _dimension_of(a) in RELATED_DIMENSIONS[fact]
    )


def _validate(
    measures: Sequence[str], by: Sequence[str], filters: Mapping[str, object]
) -> None:
    dimensions = {*filters, *map(_dimension_of, by)} - {""}
    unknown = sorted(
        (set(measures) - set(MEASURES))
        | (dimensions - set(RELATED_DIMENSIONS[RESULTS]))
    )
    if unknown:
        raise ValueError(f"Unknown measures or dimensions: {', '.join(unknown)}")
    output_columns = [*map(_column_of, by), *measures]
    if not measures or len(set(output_columns)) < len(output_columns):
        raise ValueError(
            "Name at least one measure, and no two columns that are called alike."
        )


def _aggregate_fact(
    tables: Mapping[str, DataFrame],
    fact: str,
    aggregates: Sequence[str],
    by: Sequence[str],
    filters: Mapping[str, Column | str],
) -> DataFrame:
    """Compute one fact's base aggregates, apply filters and add a ``_by_`` column per attribute.

    All columns are prefixed with an underscore, so a filter resolves only against its dimension.
    """
    requested_dims = {*filters, *map(_dimension_of, by)}
    season_via_race = (
        "dim_season" in requested_dims and "dim_race" in RELATED_DIMENSIONS[fact]
    )
    dimensions = [
        d
        for d in RELATED_DIMENSIONS[fact]
        if d in requested_dims or (season_via_race and d == "dim_race")
    ]
    join_keys = {
        dimension: f"{dimension.removeprefix('dim_')}_key" for dimension in dimensions
    }
    grain = [
        f"{k} AS _{k}"
        for k in join_keys.values()
        if not (season_via_race and k == "season_key")
    ]
    grain += [f"{a} AS _by_{a}" for a in by if not _dimension_of(a)]
    df = tables[fact].selectExpr(
        *grain, *(f"{_BASE_AGGREGATES[agg][0]} AS {agg}" for agg in aggregates)
    )
    group_columns = df.columns[: len(grain)]
    # A driver has about one row per race, so pre-aggregating at that grain would waste a shuffle.
    if "_race_key" not in group_columns or not any(
        "_driver_" in column for column in group_columns
    ):
        df = df.groupBy(*group_columns).agg(
            *(expr(f"{_BASE_AGGREGATES[agg][1]}({agg}) AS {agg}") for agg in aggregates)
        )
    for dimension, key in join_keys.items():
        columns = [_column_of(a) for a in by if _dimension_of(a) == dimension]
        dimension_exprs = [f"{column} AS _by_{column}" for column in columns]
        if season_via_race and dimension == "dim_race":
            dimension_exprs.append("season_key AS _season_key")
        joined = df.join(tables[dimension], expr(f"_{key} = {key}"), "left")
        if dimension in filters:
            joined = joined.filter(filters[dimension])
        df = joined.selectExpr(*df.columns, *dimension_exprs)
    return df


def _evaluate_measures(
    tables: Mapping[str, DataFrame],
    measures: Sequence[str],
    by: Sequence[str],
    filters: Mapping[str, Column | str],
) -> DataFrame:
    """Evaluate measures whose facts can all be grouped by every attribute in ``by``."""
    aggregates_by_fact: dict[str, set[str]] = defaultdict(set)
    for name in measures:
        aggregates_by_fact[MEASURES[name].fact].update(MEASURES[name].totals)
    df = union_all(
        _aggregate_fact(tables, fact, sorted(names), by, filters)
        for fact, names in aggregates_by_fact.items()
    )
    dimension_columns = [f"_by_{_column_of(a)}" for a in by if _dimension_of(a)]
    if dimension_columns:
        df = df.fillna(BLANK_LABEL, dimension_columns)
    group_columns = [
        expr(f"_by_{column} AS {column}") for column in map(_column_of, by)
    ]
    formulas = {
        name: MEASURES[name].formula.format(*MEASURES[name].totals) for name in measures
    }
    return df.groupBy(*group_columns).agg(
        *(expr(f"{f} AS {name}") for name, f in formulas.items())
    )


def _join_coarser_measures(
    df: DataFrame, coarse_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join measures computed at a coarser grain; they repeat across the remaining attributes."""
    if not join_keys:
        return df.withColumns(
            {name: coarse_df.select(name).scalar() for name in coarse_df.columns}
        )
    aliases = {column: f"_{column}" for column in join_keys}
    join_condition = expr(
        " AND ".join(f"{column} <=> {alias}" for column, alias in aliases.items())
    )
    return df.join(coarse_df.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


def slice_measures(
    tables: Mapping[str, DataFrame],
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Evaluate ``measures`` for each combination of the attributes in ``by``.

    An attribute is a dimension column, such as ``dim_season.era``, or the unqualified name of a
    fact column. Null or unmatched string attributes of a dimension are shown as ``(blank)``.
    ``filters`` maps a dimension to a predicate on its columns, which are all null for a fact row
    with no match in that dimension.

    Output rows come from the measured facts that every attribute applies to, or from the race
    results if there are none.
    """
    filters = filters or {}
    _validate(measures, by, filters)
    measures_by_grain: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for name in measures:
        measures_by_grain[_applicable_attributes(MEASURES[name].fact, by)].append(name)
    df = _evaluate_measures(
        tables, measures_by_grain.pop(tuple(by), ["race_entries"]), by, filters
    )
    for grain, names in measures_by_grain.items():
        coarse_df = _evaluate_measures(tables, names, grain, filters)
        df = _join_coarser_measures(df, coarse_df, [_column_of(a) for a in grain])
    measure_exprs = [
        f"coalesce({m}, 0) AS {m}" if MEASURES[m].is_count else m for m in measures
    ]
    return df.selectExpr(*map(_column_of, by), *measure_exprs)
