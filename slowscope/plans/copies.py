"""Clean-up: remove files that were ingested twice under different ids.

A file is covered by another one if every event of it is also an event of the
other; a log that grew and came in under a new id thus covers its earlier state.
Covered files leave the file map and the event tables with one commit, and no
event is lost, since a file that stays holds each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.session import stored
from slowscope.sources import dataset
from slowscope.sources import tables as T


def event_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(file_id, event, copies) of all event tables; equal events of any two files have one key.

    The key covers the table and all columns but the file's id and path. Null and
    empty text differ in it, because JSON leaves out null fields only.
    """

    def of(name: str) -> DataFrame:
        columns = [c for c in T.TABLE_SCHEMAS[name].names if c not in ("file_id", "file_path")]
        content = F.to_json(F.struct(F.lit(name).alias("event_table"), *columns))
        return tables[name].select("file_id", F.md5(content).alias("event"))

    return reduce(DataFrame.unionByName, map(of, tables)).groupBy("file_id", "event").agg(F.count(F.lit(1)).alias("copies"))


def _holding(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Those ``pairs (file_id, size, other)`` whose ``other`` file has all ``size`` events of the first."""
    others = events.select(F.col("file_id").alias("other"), "event")
    shared = pairs.join(events.select("file_id", "event"), "file_id").join(others, ["other", "event"])
    return shared.groupBy("file_id", "other", "size").count().where("count = size").select("file_id", "other")


def covering_files(events: DataFrame) -> DataFrame:
    """For each file of ``events (file_id, event)``, distinct rows, the smallest id of the files that stay and cover it.

    Of files with the same events only the smallest id is compared further. A file
    that covers another one holds its rarest event too, so only the holders of that
    event are compared with it: first the largest holder, which settles the many
    earlier states of a growing log, then those holders that no other file covered.
    """
    bits = lambda salt: F.bit_xor(F.xxhash64(F.lit(salt), "event"))
    sizes = events.groupBy("file_id").agg(F.count(F.lit(1)).alias("size"), bits(0).alias("a"), bits(1).alias("b"))
    first = sizes.groupBy("size", "a", "b").agg(F.min("file_id").alias("first"))
    files = stored(sizes.join(first, ["size", "a", "b"]).select("file_id", "size", "first"), "files")
    leading = stored(events.select("file_id", "event").join(files.where("file_id = first").drop("first"), "file_id"), "events")
    holders = leading.groupBy("event").agg(F.count(F.lit(1)).alias("holders"), F.max(F.struct("size", "file_id")).alias("largest"))
    rarest = leading.join(holders, "event").groupBy("file_id", "size").agg(F.min(F.struct("holders", "event", "largest")).alias("rare"))
    rarest = stored(rarest.select("file_id", "size", "rare.event", F.col("rare.largest.file_id").alias("other"), F.col("rare.largest.size").alias("other_size")), "rarest")
    settled = stored(_holding(rarest.where("other_size > size").select("file_id", "size", "other"), leading), "settled")
    unsettled = leading.join(settled, "file_id", "left_anti").select(F.col("file_id").alias("other"), F.col("size").alias("other_size"), "event")
    pairs = rarest.select("file_id", "size", "event").join(unsettled, "event").where("other_size > size").select("file_id", "size", "other")
    covered = stored(_holding(pairs, leading), "covered")
    staying = covered.join(covered.select(F.col("file_id").alias("other")).distinct(), "other", "left_anti")
    best = staying.groupBy(F.col("file_id").alias("first")).agg(F.min("other").alias("cover"))
    twin = F.when(F.col("file_id") != F.col("first"), F.col("first"))
    return files.join(best, "first", "left").select("file_id", F.coalesce("cover", twin).alias("covered_by"))


def remove_copied_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Remove covered files from a dataset; report every file's events and the file that covers it, null if it stays.

    Rows without a file id belong to no file and stay. Files are judged as they were when
    the run began: rows that an ingest adds meanwhile stay, also those of a removed file.
    """
    root, version = dataset_dir.rstrip("/"), dataset.new_version()
    seen = dataset.commits(spark, root)
    events = stored(event_keys({name: T.read_table(spark, root, name, seen).where("file_id is not null") for name in T.EVENT_TABLES}), "event-keys")
    counts = events.groupBy("file_id").agg(F.sum("copies").alias("event_rows"))
    report = f"{root}/cleanup_runs/version={version}"
    counts.join(covering_files(events), "file_id").write.parquet(report)
    judged = spark.read.parquet(report)
    judged.where("covered_by is not null").select("file_id").write.parquet(f"{root}/removed/version={version}")
    if not dataset.commit_upkeep(spark, root, version, dataset.COPIES, seen):
        return remove_copied_files(spark, root)
    return judged
