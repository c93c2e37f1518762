"""Retention: move events older than some days from the event tables of a dataset to its archive.

The old rows are copied to the archive first. One marker then commits both sides:
the copies become visible and the originals are left out by every reader. A run
that stops earlier has changed nothing, and kept rows are never rewritten; the next compaction drops the originals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.plans.ingest import write_events
from slowscope.sources import dataset
from slowscope.sources import tables as T


def expire_old_events(spark: SparkSession, dataset_dir: str, keep_days: int = 7, as_of: int | None = None) -> DataFrame:
    """Archive events dated more than ``keep_days`` before ``as_of`` (the newest event unless given); report rows per table and file.

    Events without a time are kept. Rows of ingests that end meanwhile are left for the next run.
    """
    root, version = dataset_dir.rstrip("/"), dataset.new_version()
    seen = dataset.commits(spark, root)
    tables = {name: T.read_table(spark, root, name, seen) for name in T.EVENT_TABLES}
    if as_of is None:
        as_of = max(rows.agg(F.coalesce(F.max("ts_epoch"), F.lit(0))).first()[0] for rows in tables.values())
    old = T.expired(as_of - 86400 * keep_days)
    for name, rows in tables.items():
        write_events(rows.where(old), root, f"archived_{name}", version)
    counts = [
        rows.groupBy("file_id").agg(F.count(F.when(~old, 1)).alias("kept_rows"), F.count(F.when(old, 1)).alias("archived_rows")).select(F.lit(name).alias("table_name"), "*")
        for name, rows in tables.items()
    ]
    report = f"{root}/retention_runs/version={version}"
    reduce(DataFrame.unionByName, counts).write.parquet(report)
    if not dataset.commit_upkeep(spark, root, version, f"{dataset.BEFORE}{as_of - 86400 * keep_days}", seen):
        return expire_old_events(spark, root, keep_days, as_of)
    return spark.read.parquet(report)


def read_archive(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """All archived rows of an event table."""
    versions = [c.version for c in dataset.commits(spark, dataset_dir)]
    return T.read_versions(spark, dataset_dir, f"archived_{name}", T.TABLE_SCHEMAS[name], versions).drop("place", "version")
