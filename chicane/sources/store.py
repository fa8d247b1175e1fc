"""Named Parquet tables, stored as directories, as catalog tables or as both."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from chicane.sources import files

_LAYOUT = "layout"


def _plain(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"Not a plain table or namespace name: {name!r}")
    return name


def _describe_layout(df: DataFrame, partition_by: Sequence[str]) -> dict[str, Any]:
    return {"schema": df.schema.jsonValue(), "partition_by": list(partition_by)}


def _new_versioned_layout(df: DataFrame, partition_by: Sequence[str]) -> dict[str, Any]:
    return {**_describe_layout(df, partition_by), "version": uuid.uuid4().hex}


def _build_writer(
    df: DataFrame, partition_by: Sequence[str], rebalance: bool = True
) -> DataFrameWriter:
    if not partition_by:
        return df.write.format("parquet").mode("overwrite")
    output_df = df.hint("rebalance", *partition_by) if rebalance else df
    # Partitioned tables are the large ones. Zstandard halves hex keys, which Snappy can't compress.
    writer = output_df.write.format("parquet").option("compression", "zstd")
    return writer.mode("overwrite").partitionBy(*partition_by)


class TableStore:
    """A set of tables that jobs write and read by name.

    With only ``root``, each table is a directory under it. With only ``namespace``, each is a
    catalog table in that namespace's location. With both, the catalog tables are external tables
    over the directories, so the data is written once.

    A table's schema is saved to a metadata file after the data is written. A directory with neither
    that file nor Spark's ``_SUCCESS`` marker is an incomplete write and is not treated as a table.

    A full overwrite has two steps: the new version is staged under ``_spare``, then the staging and
    live directories are swapped. A failed write therefore leaves the table unchanged, and the
    previous version remains available until the next one is staged.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, namespace: str | None = None
    ) -> None:
        if not root and not namespace:
            raise ValueError(
                "A store needs a root folder, a catalog namespace or both."
            )
        if namespace:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_plain(namespace)}")
        self.spark = spark
        self.namespace = namespace
        self.root = files.qualify_path(
            spark, root or spark.catalog.getDatabase(namespace).locationUri
        )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> TableStore:
        """Create an empty temporary store whose files last for the lifetime of the application."""
        return cls(spark, files.create_scratch_folder(spark, _plain(prefix)))

    @classmethod
    @contextmanager
    def scratch_catalog(cls, spark: SparkSession, prefix: str) -> Iterator[TableStore]:
        """Yield a temporary store with its own catalog namespace, which is dropped on exit."""
        location = files.create_scratch_folder(spark, _plain(prefix))
        namespace = location.rsplit("/", 1)[1].replace("-", "_")
        spark.sql(
            f"CREATE NAMESPACE {namespace} LOCATION :home", args={"home": location}
        )
        try:
            yield cls(spark, files.create_scratch_folder(spark, prefix), namespace)
        finally:
            spark.sql(f"DROP NAMESPACE {namespace} CASCADE")

    def path(self, name: str) -> str:
        return f"{self.root}/{_plain(name)}"

    def exists(self, name: str) -> bool:
        return self._layout(name) is not None

    def version(self, name: str) -> str | None:
        """Return an ID that changes on each full overwrite, or None if written externally."""
        return (self.read_note(name, _LAYOUT) or {}).get("version")

    def partitions(self, name: str, column: str) -> list[str] | None:
        """List partition values as strings, or None unless partitioned by ``column`` alone."""
        if (self._layout(name) or {}).get("partition_by") != [column]:
            return None
        entries = files.list_folder(self.spark, self.path(name))
        return [
            entry.partition("=")[2]
            for entry in entries
            if entry.startswith(f"{column}=")
        ]

    def read(self, name: str) -> DataFrame:
        """Read the table with the schema and column order it was written with."""
        layout = self._layout(name)
        if layout is None:
            raise FileNotFoundError(f"No complete table at {self.path(name)}")
        schema = StructType.fromJson(layout["schema"])
        if self.namespace:
            df = self.spark.table(self._register(name, schema, layout["partition_by"]))
        else:
            df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.selectExpr(*schema.names) if layout["partition_by"] else df

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        self.draft(name, df, partition_by, rebalance)
        self.publish(name)

    def draft(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Stage the table's next version, which readers do not see until it is published.

        ``rebalance`` adds a shuffle. It coalesces a small partition into one file and splits a
        large one across many tasks.
        """
        self._settle(name)
        staging_path = self._spare(name)
        writer = _build_writer(df, partition_by, rebalance)
        writer.option("partitionOverwriteMode", "static").save(staging_path)
        files.write_note(
            self.spark,
            f"{staging_path}/_{_LAYOUT}.json",
            _new_versioned_layout(df, partition_by),
        )

    def publish(self, *names: str) -> None:
        """Publish the staged versions of these tables, rolling all back if any swap fails."""
        swapped = []
        try:
            for name in names:
                self._swap(name)
                swapped.append(name)
        finally:
            if len(swapped) < len(names):
                self._settle(names[len(swapped)])
                for name in swapped:
                    self._swap(name)
        if self.namespace:
            for name in names:
                layout = self._layout(name)
                self._register(
                    name, StructType.fromJson(layout["schema"]), layout["partition_by"]
                )

    def replace_unless_empty(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table, unless it already exists and ``df`` is empty."""
        self._settle(name)
        if not (self.exists(name) and df.isEmpty()):
            self.replace(name, df, partition_by)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions' files untouched."""
        self._settle(name)
        layout = self._layout(name)
        if layout is not None and layout["partition_by"] != list(partition_by):
            raise ValueError(f"{name} is not partitioned by {', '.join(partition_by)}")
        writer = _build_writer(df, partition_by, rebalance)
        writer.option("partitionOverwriteMode", "dynamic").save(self.path(name))
        if layout is None:
            self.write_note(name, _LAYOUT, _new_versioned_layout(df, partition_by))
        if self.namespace:
            self.spark.catalog.recoverPartitions(
                self._register(name, df.schema, partition_by)
            )

    def keep(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize ``df`` as the table and read it back for downstream steps."""
        self.replace(name, df, partition_by)
        return self.read(name)

    def read_note(self, name: str, key: str) -> Any:
        return files.read_note(self.spark, f"{self.path(name)}/_{key}.json")

    def write_note(self, name: str, key: str, metadata: Any) -> None:
        """Write a small JSON metadata file next to the data. A full overwrite discards it."""
        files.write_note(self.spark, f"{self.path(name)}/_{key}.json", metadata)

    def _spare(self, name: str) -> str:
        return f"{self.root}/_spare/{_plain(name)}"

    def _swap(self, name: str) -> None:
        """Swap the live and staging directories, dropping the catalog entry to be re-registered."""
        if self.namespace:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.namespace}.{name}")
        live_path = self.path(name)
        staging_path = self._spare(name)
        for source, target in (
            (live_path, f"{staging_path}.old"),
            (staging_path, live_path),
            (f"{staging_path}.old", staging_path),
        ):
            if files.exists(self.spark, source):
                files.rename(self.spark, source, target)

    def _settle(self, name: str) -> None:
        """Recover from an interrupted swap by moving the old version to whichever path is free."""
        live_path = self.path(name)
        staging_path = self._spare(name)
        if files.exists(self.spark, f"{staging_path}.old"):
            target = staging_path if files.exists(self.spark, live_path) else live_path
            files.rename(self.spark, f"{staging_path}.old", target)

    def _layout(self, name: str) -> dict[str, Any] | None:
        """Return the saved layout, or infer it from the completed output of another Spark job."""
        if layout := self.read_note(name, _LAYOUT):
            return layout
        entries = files.list_folder(self.spark, self.path(name))
        if "_SUCCESS" not in entries or all(
            entry.startswith(("_", ".")) for entry in entries
        ):
            return None
        partition_by = {entry.partition("=")[0] for entry in entries if "=" in entry}
        return _describe_layout(
            self.spark.read.parquet(self.path(name)), sorted(partition_by)
        )

    def _register(
        self, name: str, schema: StructType, partition_by: Sequence[str]
    ) -> str:
        """Register the table in the catalog if it is missing, and return its qualified name."""
        qualified_name = f"{self.namespace}.{name}"
        if not self.spark.catalog.tableExists(qualified_name):
            partition_clause = (
                f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema.toNullable().toDDL()})"
                f" USING parquet {partition_clause} LOCATION :path",
                args={"path": self.path(name)},
            )
            if partition_by:
                self.spark.catalog.recoverPartitions(qualified_name)
        return qualified_name
