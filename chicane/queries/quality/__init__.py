"""Data quality checks on a warehouse built from a data directory."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from chicane.operators import quality
from chicane.operators.checks import DATA_CHECKS
from chicane.plans.models import DIMENSIONS, MARTS, Warehouse
from chicane.plans.warehouse import materialize_tables, run_checks


def _materialize_warehouse(
    spark: SparkSession, data_dir: str, *layers: Collection[str]
) -> Warehouse:
    warehouse = Warehouse.of_folder(spark, data_dir)
    materialize_tables(spark, warehouse, *layers)
    return warehouse


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the lookup, fact and mart tables."""
    return quality.check_unique(_materialize_warehouse(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null IDs in the lookup tables and null names in the dimensions and marts."""
    return quality.check_not_null(_materialize_warehouse(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys."""
    return quality.check_relationships(
        _materialize_warehouse(spark, data_dir, ["dim_race"])
    )


def check_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are out of range or not among the accepted values."""
    return quality.check_values(_materialize_warehouse(spark, data_dir))


def check_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seasons with inconsistent drivers' championship data."""
    return quality.check_champions(Warehouse.of_folder(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pass, warn or fail status for each check on the source data.

    For a persisted warehouse, use ``check_warehouse`` or the ``check`` command. They also run the
    key checks, persist the report and fail the run if any check fails.
    """
    return run_checks(
        spark, _materialize_warehouse(spark, data_dir, DIMENSIONS, MARTS), DATA_CHECKS
    )
