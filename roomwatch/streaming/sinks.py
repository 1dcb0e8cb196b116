"""Stream sinks: file tables, per-batch writes and keyed-table merges.

File sinks are exactly once through their commit log.  Keyed tables (latest
state, current alerts) are plain Parquet tables to which each micro-batch
appends the groups it changed, so a merge costs the changes, not the table.

Every ``start_*`` function takes ``every``: an interval such as ``30 seconds`` between
micro-batches of a query that runs until it is stopped.  Without it the query drains
what is there and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

LIVE_COL = "_live"


def _triggered(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


def start_file_sink(stream: DataFrame, path: str, checkpoint: str, mode: str = "append",
                    partition_by: Sequence[str] = (), every: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Start a file sink (exactly once)."""
    w = stream.writeStream.outputMode(mode).format(fmt).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _triggered(w, every).start(path)


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str = "update", every: str | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for each micro-batch."""
    w = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    return _triggered(w, every).start()


def start_console(stream: DataFrame, checkpoint: str, mode: str = "update",
                  every: str | None = None) -> StreamingQuery:
    """Print each micro-batch, for watching a job by eye."""
    w = (stream.writeStream.outputMode(mode).format("console").option("truncate", False)
         .option("checkpointLocation", checkpoint))
    return _triggered(w, every).start()


def start_kafka_sink(stream: DataFrame, options: dict[str, str], checkpoint: str,
                     every: str | None = None) -> StreamingQuery:
    """Publish ``key``/``value`` (and optional ``topic``) columns to Kafka."""
    w = stream.writeStream.format("kafka").options(**options).option("checkpointLocation", checkpoint)
    return _triggered(w, every).start()


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def write_batch_partition(batch: DataFrame, path: str, batch_id: int,
                          partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch into its own ``batch_id=N`` partition.

    Re-running the batch after a failure overwrites the same partition, so
    the write is idempotent.
    """
    (batch.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *partition_by).parquet(path))


def replace_groups(updates: DataFrame, path: str, group_keys: Sequence[str], batch_id: int,
                   touched_groups: DataFrame | None = None) -> None:
    """Replace every group of a keyed table that the batch touches.

    A group is all rows with the same ``group_keys``.  The batch's rows are appended as its own
    partition, and readers take each group from the newest batch that has it.
    ``touched_groups`` may name more groups than ``updates`` holds rows for; the
    others get a marker row instead, which deletes them.  A replayed batch overwrites its own partition only.
    """
    rows = updates.withColumn(LIVE_COL, F.lit(True))
    if touched_groups is not None:
        markers = touched_groups.select(*group_keys).distinct().withColumn(LIVE_COL, F.lit(False))
        rows = rows.unionByName(markers, allowMissingColumns=True)
    write_batch_partition(rows, path, batch_id)


def read_keyed_table(spark: SparkSession, path: str, group_keys: Sequence[str]) -> DataFrame:
    """The current rows of a table written by :func:`replace_groups`."""
    newest = F.max("batch_id").over(Window.partitionBy(*group_keys))
    return (spark.read.parquet(path).withColumn("_newest", newest)
            .where((F.col("batch_id") == F.col("_newest")) & F.col(LIVE_COL)).drop("_newest", "batch_id", LIVE_COL))
