"""CSV I/O with a header row, in a spreadsheet-compatible dialect that preserves string values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from chicane.sources.schemas import INPUT_SCHEMAS

_CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves leading and trailing whitespace.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    return df.write.format("csv").options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def csv_reader(spark: SparkSession, schema: str) -> DataFrameReader:
    """Return a multiline CSV reader that fails if a header or value does not match the schema."""
    return (
        spark.read.format("csv")
        .schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
    )


def read_status_groups(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read the manually maintained status-to-group lookup. Empty fields are read as null."""
    return (
        csv_reader(spark, INPUT_SCHEMAS["status_groups"])
        .option("nullValue", r"\N")
        .load(path)
    )
