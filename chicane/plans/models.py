"""Define the warehouse models and their dependencies, and resolve their tables lazily."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chicane.functions.racing import LAPPED_STATUS_PATTERN
from chicane.operators import dimensions, facts, ingest, marts, staging
from chicane.sources.csv_files import read_status_groups
from chicane.sources.pages import FEEDS
from chicane.sources.store import TableStore
from chicane.sources.tables import read_table

# A model is a tuple of the function that builds a table, followed by its input table names.
RAW = {
    "seasons": (ingest.ingest_seasons, "pages"),
    "circuits": (ingest.ingest_circuits, "pages"),
    "drivers": (ingest.ingest_drivers, "pages"),
    "constructors": (ingest.ingest_constructors, "pages"),
    "status": (ingest.ingest_status, "pages"),
    "races": (ingest.ingest_races, "pages"),
    "results": (ingest.ingest_results, "pages"),
    "qualifying": (ingest.ingest_qualifying, "pages"),
    "pit_stops": (ingest.ingest_pit_stops, "pages", "races"),
    "driver_standings": (ingest.ingest_driver_standings, "pages"),
    "constructor_standings": (ingest.ingest_constructor_standings, "pages"),
}

STAGING = {
    "stg_seasons": (staging.stg_seasons, "seasons"),
    "stg_circuits": (staging.stg_circuits, "circuits"),
    "stg_drivers": (staging.stg_drivers, "drivers"),
    "stg_constructors": (staging.stg_constructors, "constructors"),
    "stg_status": (staging.stg_status, "status"),
    "stg_races": (staging.stg_races, "races"),
    "stg_results": (staging.stg_results, "results"),
    "stg_qualifying": (staging.stg_qualifying, "qualifying"),
    "stg_pit_stops": (staging.stg_pit_stops, "pit_stops"),
    "stg_driver_standings": (staging.stg_driver_standings, "driver_standings"),
    "stg_constructor_standings": (
        staging.stg_constructor_standings,
        "constructor_standings",
    ),
}

DIMENSIONS = {
    "dim_driver": (dimensions.dim_driver, "stg_drivers"),
    "dim_constructor": (dimensions.dim_constructor, "stg_constructors"),
    "dim_circuit": (dimensions.dim_circuit, "stg_circuits"),
    "dim_race": (dimensions.dim_race, "stg_races", "dim_circuit"),
    "dim_season": (dimensions.dim_season, "stg_seasons"),
    "dim_status": (dimensions.dim_status, "stg_status", "status_groups"),
}

FACTS = {
    "fct_race_results": (facts.fct_race_results, "stg_results", "dim_race"),
    "fct_qualifying": (facts.fct_qualifying, "stg_qualifying"),
    "fct_pit_stops": (facts.fct_pit_stops, "stg_pit_stops"),
    "fct_driver_standings": (facts.fct_driver_standings, "stg_driver_standings"),
    "fct_constructor_standings": (
        facts.fct_constructor_standings,
        "stg_constructor_standings",
    ),
}

MARTS = {
    "mart_driver_career": (
        marts.mart_driver_career,
        "fct_race_results",
        "fct_driver_standings",
        "dim_driver",
    ),
    "mart_constructor_career": (
        marts.mart_constructor_career,
        "fct_race_results",
        "fct_constructor_standings",
        "dim_constructor",
    ),
    "mart_season_summary": (
        marts.mart_season_summary,
        "fct_race_results",
        "fct_driver_standings",
        "fct_constructor_standings",
        "dim_driver",
        "dim_constructor",
    ),
}

STAR = {**DIMENSIONS, **FACTS, **MARTS}
MODELS = {"pages": (ingest.latest_landings, "landings"), **RAW, **STAGING, **STAR}

_LAPPED_OPTION_MODELS = ("dim_status", "fct_race_results")


def upstream_of(name: str) -> set[str]:
    """Return a table's direct and transitive upstream dependencies."""
    inputs = MODELS[name][1:] if name in MODELS else ()
    return set(inputs).union(*map(upstream_of, inputs))


class Warehouse(Mapping[str, DataFrame]):
    """Lazy mapping of table names to DataFrames, read from ``sources`` or built by their models.

    Nothing is computed or persisted: each table is only a query plan over its inputs.
    ``lapped`` is the regular expression for the statuses of lapped cars, and ``raw`` is the store
    that holds the raw layer, if any.
    """

    def __init__(
        self,
        sources: Mapping[str, Callable[[], DataFrame]],
        lapped: str = LAPPED_STATUS_PATTERN,
        raw: TableStore | None = None,
    ) -> None:
        self.lapped = lapped
        self.raw = raw
        self._sources = sources
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def of_folder(
        cls, spark: SparkSession, data_dir: str, status_groups_csv: str | None = None
    ) -> Warehouse:
        """Create a warehouse from a data folder's landed pages (lookups) and raw tables (facts).

        Status groups are read from ``status_groups_csv`` if given, otherwise from the folder.
        """

        def table_loader(name: str) -> Callable[[], DataFrame]:
            return lambda: read_table(spark, data_dir, name)

        def standings_loader(championship: str) -> Callable[[], DataFrame]:
            return lambda: ingest.split_standings(
                table_loader("raw_standings")(), championship
            )

        def load_status_groups() -> DataFrame:
            return (
                read_status_groups(spark, status_groups_csv)
                if status_groups_csv
                else table_loader("status_groups")()
            )

        return cls(
            {
                "landings": table_loader("api_pages"),
                "status_groups": load_status_groups,
                "results": table_loader("raw_results"),
                "qualifying": table_loader("raw_qualifying"),
                "pit_stops": table_loader("raw_pit_stops"),
                "driver_standings": standings_loader("driver"),
                "constructor_standings": standings_loader("constructor"),
            }
        )

    @classmethod
    def of_stores(
        cls,
        raw: TableStore,
        star: TableStore | None = None,
        lapped: str = LAPPED_STATUS_PATTERN,
    ) -> Warehouse:
        """Create a warehouse from a stored raw layer and, if given, the star schema built on it."""
        stores = dict.fromkeys(FEEDS, raw) | (dict.fromkeys(STAR, star) if star else {})
        sources = {name: partial(store.read, name) for name, store in stores.items()}
        return cls(sources, lapped, raw)

    def derive(self, name: str, **options: object) -> DataFrame:
        """Build a table from its model, ignoring any source or cached DataFrame of that name."""
        build_fn, *inputs = MODELS[name]
        if name in _LAPPED_OPTION_MODELS:
            options["lapped"] = self.lapped
        return build_fn(*(self[table] for table in inputs), **options)

    def knows(self, name: str) -> bool:
        """Return whether the table is cached or has a source, so it may differ from its model."""
        return name in self._tables or name in self._sources

    def reads(self, name: str) -> bool:
        """Return whether the table has a source, so it need not be built from its model."""
        return name in self._sources

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            source = self._sources.get(name)
            self._tables[name] = source() if source else self.derive(name)
        return self._tables[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        """Override a table with ``df``, such as a persisted copy, for models built afterwards."""
        self._tables[name] = df

    def __iter__(self) -> Iterator[str]:
        return iter({**self._sources, **self._tables, **MODELS})

    def __len__(self) -> int:
        return sum(1 for _ in self)
