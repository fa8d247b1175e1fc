"""Read and write season datasets as Parquet and CSV, partitioned by year and session type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chicane.sources import files
from chicane.sources.csv_files import csv_reader, csv_writer
from chicane.sources.tables import empty_table

FORMATS = ("parquet", "csv")

SCHEMA = """
    year INT, session_type STRING, round BIGINT, event_name STRING, country STRING, driver STRING,
    full_name STRING, team STRING, grid DOUBLE, position DOUBLE, points DOUBLE, status STRING"""
_COLUMN_TYPES = dict(field.split() for field in SCHEMA.split(","))


def save_datasets(df: DataFrame, folder: str, file_format: str) -> None:
    """Overwrite only the year and session type partitions present in ``df``."""
    rebalanced_df = df.hint("rebalance", "year", "session_type")
    writer = (
        csv_writer(rebalanced_df)
        if file_format == "csv"
        else rebalanced_df.write.format(file_format)
    )
    writer.partitionBy("year", "session_type").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).save(f"{folder}/{file_format}")


def list_saved_datasets(
    spark: SparkSession, folder: str, file_format: str
) -> set[tuple[int, str]]:
    """Return the ``(year, session_type)`` partitions saved in the given format."""

    def list_partition_values(path: str, column: str) -> list[str]:
        names = files.list_folder(spark, path)
        return [
            name.partition("=")[2] for name in names if name.startswith(f"{column}=")
        ]

    root = f"{folder}/{file_format}"
    return {
        (int(year), session_type)
        for year in list_partition_values(root, "year")
        for session_type in list_partition_values(f"{root}/year={year}", "session_type")
    }


def read_datasets(
    spark: SparkSession,
    folder: str,
    file_format: str,
    partitions: set[tuple[int, str]] | None = None,
) -> DataFrame:
    """Read the given partitions (all by default) in one file format."""
    partitions = (
        list_saved_datasets(spark, folder, file_format)
        if partitions is None
        else partitions
    )
    if not partitions:
        return empty_table(spark, SCHEMA)
    root = f"{folder}/{file_format}"
    reader = (
        csv_reader(spark, SCHEMA) if file_format == "csv" else spark.read.schema(SCHEMA)
    )
    paths = [
        f"{root}/year={year}/session_type={session_type}"
        for year, session_type in sorted(partitions)
    ]
    return (
        reader.format(file_format)
        .option("basePath", root)
        .load(paths)
        .selectExpr(*_COLUMN_TYPES)
    )


def read_saved_rows(
    spark: SparkSession,
    folder: str,
    years: Sequence[int] | None = None,
    session_type: str = "R",
) -> DataFrame:
    """Read the given years (all by default) from Parquet, falling back to CSV per partition."""
    parquet_partitions, csv_partitions = (
        {
            (year, saved_type)
            for year, saved_type in list_saved_datasets(spark, folder, file_format)
            if saved_type == session_type and (years is None or year in years)
        }
        for file_format in FORMATS
    )
    return read_datasets(spark, folder, "parquet", parquet_partitions).unionByName(
        read_datasets(spark, folder, "csv", csv_partitions - parquet_partitions)
    )


def load_datasets(
    spark: SparkSession,
    folder: str,
    years: Sequence[int] | None = None,
    session_type: str = "R",
) -> DataFrame:
    """Return :func:`read_saved_rows` with empty strings converted to null, matching CSV reads."""
    return read_saved_rows(spark, folder, years, session_type).selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if dtype == "STRING" else name
            for name, dtype in _COLUMN_TYPES.items()
        )
    )
