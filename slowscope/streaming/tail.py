"""Streaming ingest: follow arriving log lines and keep the tables of a dataset current.

Every micro-batch becomes one committed version of the dataset, with the same
tables that a batch ingest writes, so reports see streamed rows as soon as a batch
ends. A version carries the number of its batch; a batch that is run again after a
stop finds its version committed and does nothing.

Which lines have arrived is kept as one bit a line, next to the rows, so repeated
deliveries count once whatever their delay, and no state has to be held open.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slowscope.plans.ingest import write_version
from slowscope.schemas import INGEST_RUNS
from slowscope.sources import dataset
from slowscope.sources import tables as T
from slowscope.streaming import buckets

# The JVM runs methods above 8000 bytes uncompiled, so Spark has to split those of the typed columns.
SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SEEN = "file_name string, word bigint, bits bigint"


def stream_versions(spark: SparkSession, dataset_dir: str, stream: str) -> list[str]:
    """Versions that a stream has committed."""
    return [c.version for c in dataset.commits(spark, dataset_dir) if c.version.startswith(f"{stream}-batch")]


def append_lines(lines: DataFrame, dataset_dir: str, stream: str, batch_id: int) -> None:
    """Commit the lines of one micro-batch that have not arrived before.

    A file's first lines replace the rows that the dataset had of it before the
    stream; later ones are added. Byte offsets stay null, as a batch holds only parts of files.
    """
    spark, root = lines.sparkSession, dataset_dir.rstrip("/")
    earlier, batch = stream_versions(spark, root, stream), f"{stream}-batch{batch_id:09d}-"
    if any(version.startswith(batch) for version in earlier):
        return
    version = batch + uuid.uuid4().hex[:12]
    seen = T.read_versions(spark, root, "seen", SEEN, earlier).groupBy("file_name", "word").agg(F.bit_or("bits").alias("bits"))
    write_version(spark, lines, root, version, seen=seen)
    buckets.write_windows(spark, root, version)
    dataset.commit(spark, root, version)


def start_tail(
    lines: DataFrame, dataset_dir: str, checkpoint_dir: str, stream: str = "tail", available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Start the streaming ingest of a log-line stream into a dataset.

    ``stream`` names it within the dataset; a stream keeps its name and checkpoint over restarts.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        for name, value in SETTINGS.items():
            batch.sparkSession.conf.set(name, value)  # a stream has a session of its own
        append_lines(batch, dataset_dir, stream, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(append)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def tail_report(spark: SparkSession, dataset_dir: str, stream: str = "tail") -> DataFrame:
    """Per log file read by the stream: file id and line counts, as the batch ingest reports them."""
    runs = T.read_versions(spark, dataset_dir, "ingest_runs", INGEST_RUNS, stream_versions(spark, dataset_dir, stream))
    counts = ("lines", "slow_rows", "connection_rows", "auth_rows", "rejected_lines")
    return runs.groupBy("file_name", "file_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def live_workload_report(spark: SparkSession, dataset_dir: str, stream: str = "tail") -> DataFrame:
    """Slow-query load per namespace over stored and streamed rows, as of the last committed batch.

    Stored rows of files that the stream holds are replaced by the streamed ones.
    """
    rows = T.read_table(spark, dataset_dir, "slow_queries", with_version=True)
    streamed = F.coalesce(F.col("version").startswith(f"{stream}-batch"), F.lit(False))
    return rows.groupBy("namespace").agg(
        F.count(F.when(~streamed, 1)).alias("stored_executions"),
        F.count(F.when(streamed, 1)).alias("streamed_executions"),
        F.sum("duration_ms").cast("bigint").alias("total_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.max("ts_epoch").alias("newest_epoch"),
    )
