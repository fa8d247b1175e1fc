"""A keyed Parquet table for streaming upserts, whose cost scales with batch, not table, size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chicane.sources import files
from chicane.sources.tables import empty_table

_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table: each micro-batch writes its changed rows to its own directory.

    Writes are idempotent: a batch replayed after a restart overwrites its own directory, so no rows
    are lost or duplicated. Every ``fold``-th batch also compacts the batches since the previous
    compaction, and likewise at higher powers of ``fold``, so the number of directories to read
    grows logarithmically. Directories written by this instance are deleted ``fold`` batches after
    they are compacted; those from earlier runs are left in place.

    Reads return the latest rows per key, ordered by ``version`` and then by batch ID. Files are
    sorted by a hash bucket of each ``clustered_by`` column to enable data skipping.
    """

    folder: str
    schema: str
    key: Sequence[str]
    version: Sequence[str] = ()
    clustered_by: Sequence[str] = ()
    fold: int = 16
    _own_batches: set[int] = field(default_factory=set, init=False, compare=False)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        bucket_exprs = self._buckets()
        metadata_exprs = {"batch_id": f"{batch_id}L", **bucket_exprs}
        df = df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in metadata_exprs.items())
        )
        batches_to_compact = [
            b
            for b in self._batches(batch_id - 1)
            if b > batch_id - self._span(batch_id)
        ]
        if batches_to_compact:
            df = self._newest(df.unionByName(self._scan(spark, batches_to_compact)))
        sorted_df = df.sortWithinPartitions(*bucket_exprs, self.key[0])
        sorted_df.write.mode("overwrite").parquet(self._path(batch_id))
        files.write_note(spark, self._marker(batch_id), {"batch_id": batch_id})
        self._own_batches.add(batch_id)
        self._retire(spark, batch_id)

    def versions(
        self,
        spark: SparkSession,
        as_of_batch: int | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Return the stored row versions as of a batch, by default the last committed one.

        A key may appear more than once. With ``near``, the scan is pruned to the buckets that its
        rows hash to. The bucket lists are bounded regardless of row count. Pruning is approximate,
        so callers that need an exact match must join.
        """
        last_batch = self._last_complete(spark) if as_of_batch is None else as_of_batch
        df = self._scan(spark, self._batches(last_batch))
        bucket_exprs = self._buckets()
        if near is not None and last_batch >= 0:
            buckets_df = near.selectExpr(
                *(f"collect_set({expr})" for expr in bucket_exprs.values())
            )
            for name, bucket_ids in zip(bucket_exprs, buckets_df.first()):
                df = df.filter(
                    f"{name} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
                )
        return df

    def read(
        self,
        spark: SparkSession,
        as_of_batch: int | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Return a snapshot of the table as of a batch, by default the last committed one."""
        return self._newest(self.versions(spark, as_of_batch, near)).drop(
            "batch_id", *self._buckets()
        )

    def _buckets(self) -> dict[str, str]:
        return {
            f"{name}_bucket": f"pmod(hash({name}), {_NUM_BUCKETS})"
            for name in self.clustered_by
        }

    def _retire(self, spark: SparkSession, batch_id: int) -> None:
        """Delete the batch directories no longer needed for replays or recent snapshot reads."""
        recent_snapshots = map(self._batches, range(batch_id - self.fold, batch_id + 1))
        for expired_id in self._own_batches.difference(*recent_snapshots):
            files.remove_scratch_folder(spark, self._path(expired_id))
            self._own_batches.remove(expired_id)

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch-{batch_id:012}"

    def _marker(self, batch_id: int) -> str:
        return f"{self._path(batch_id)}/_complete.json"

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by this batch's directory."""
        span = 1
        while (batch_id + 1) % (span * self.fold) == 0:
            span *= self.fold
        return span

    def _batches(self, as_of_batch: int) -> list[int]:
        """Return the batch IDs whose directories make up the snapshot as of the given batch."""
        return (
            [as_of_batch, *self._batches(as_of_batch - self._span(as_of_batch))]
            if as_of_batch >= 0
            else []
        )

    def _last_complete(self, spark: SparkSession) -> int:
        names = [
            name
            for name in files.list_folder(spark, self.folder)
            if name.startswith("batch-")
        ]
        batch_ids_desc = (int(name.removeprefix("batch-")) for name in reversed(names))
        return next(
            (b for b in batch_ids_desc if files.exists(spark, self._marker(b))), -1
        )

    def _scan(self, spark: SparkSession, batch_ids: Sequence[int]) -> DataFrame:
        schema = ", ".join(
            [self.schema, "batch_id BIGINT", *(f"{b} INT" for b in self._buckets())]
        )
        if not batch_ids:
            return empty_table(spark, schema)
        return spark.read.schema(schema).parquet(*map(self._path, batch_ids))

    def _newest(self, df: DataFrame) -> DataFrame:
        order_by = ", ".join(f"{column} DESC" for column in (*self.version, "batch_id"))
        rank_expr = (
            f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {order_by})"
        )
        return (
            df.selectExpr("*", f"{rank_expr} AS _age").filter("_age = 1").drop("_age")
        )


def start_sink(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``write_batch`` on each micro-batch, checkpointing in ``folder`` next to the tables.

    With a trigger ``interval`` such as ``"10 seconds"``, the query runs until it is stopped.
    Without one, it processes all available data and terminates.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with files.short_lived_scratch(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch_with_cleanup)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )
