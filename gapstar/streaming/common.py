"""Building blocks shared by the streaming jobs.

Every stream keeps its progress in a checkpoint folder, so a restart after a
stop resumes at the first unprocessed file.  Append-only outputs use the
Parquet file sink, whose commit log makes them exactly-once.  Running totals
and upserts use update mode with :func:`changelog_writer`: each micro-batch's
changed rows are written to a folder named by the batch id (overwritten if a
batch is replayed after a failure), and :func:`latest_changes` reads the
newest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything delivered so far."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def file_limit(max_files: int | None) -> dict[str, str]:
    """Reader options that limit the files of a micro-batch; by default it takes all that have arrived."""
    return {"maxFilesPerTrigger": str(max_files)} if max_files else {}


def append_to_table(df: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once, processing what is available now."""
    writer = df.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    return run_available(writer.outputMode("append").trigger(availableNow=True).start())


def changelog_writer(folder: str):
    """A ``foreachBatch`` function that stores each batch's rows under ``folder/batch_id=N``.

    Writing a batch overwrites its own folder only, so a batch replayed after
    a failure replaces its earlier, partial output instead of adding to it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{BATCH}={batch_id}")
    return write


def upsert_stream(df: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Run an aggregating stream in update mode, recording changed rows per batch."""
    query = (
        df.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(folder))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


def latest_changes(spark: SparkSession, folder: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest recorded row per key from a changelog written by :func:`changelog_writer`."""
    log = spark.read.parquet(folder)
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH)).alias("__v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])
