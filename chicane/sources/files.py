"""File system and materialization helpers for any Hadoop-compatible storage that Spark uses."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

_TEMP_FOLDERS: ContextVar[list[str]] = ContextVar("short_lived_folders")


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so a catalog cannot resolve it against its own location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, raising ``OSError`` if the target exists or the rename fails."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {source} to {target}")


def remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder. Only use on folders the caller created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def _create_temp_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def write_note(spark: SparkSession, path: str, note: Any) -> None:
    """Write a small JSON metadata file, such as a table's schema."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()


def read_note(spark: SparkSession, path: str) -> Any:
    """Read a file from :func:`write_note`, or return None if it is missing or partially written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the working directory shared by all executors, set by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir and current_dir.startswith(qualify_path(spark, configured_dir))
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="chicane-")
        _create_temp_folder(spark, temp_dir)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique folder under the checkpoint directory, deleted when the application exits."""
    folder = f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    _create_temp_folder(spark, folder)
    _TEMP_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders that this thread creates inside the block when the block exits."""
    created_folders: list[str] = []
    token = _TEMP_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _TEMP_FOLDERS.reset(token)
        for folder in created_folders:
            remove_scratch_folder(spark, folder)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to reliable storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back, giving Spark accurate size statistics.

    By contrast, :func:`checkpoint_rows` inherits the plan's size estimate, which iterative joins
    inflate without bound.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'rows')}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class MeasuredRows(NamedTuple):
    """A materialized DataFrame with its row count or another aggregate metric."""

    rows: DataFrame
    size: int

    def select(self, *columns: str) -> MeasuredRows:
        return MeasuredRows(self.rows.selectExpr(*columns), self.size)


def materialize_with_metric(rows: DataFrame, total: str = "count(*)") -> MeasuredRows:
    """Materialize ``rows`` and compute the SQL aggregate ``total`` in the same Spark job."""
    observation = Observation()
    materialized_df = written(rows.observe(observation, expr(total).alias("total")))
    return MeasuredRows(materialized_df, observation.get["total"] or 0)
