"""Readers for the ingested dataset and the raw inputs.

A dataset folder holds one Parquet table per name, either a single
``<name>.parquet`` file or a ``<name>/`` folder (possibly partitioned by
event date). A missing table is legal and reads as an empty DataFrame of the
declared schema, so every report returns an empty result rather than
failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from slowscope.schemas import TABLE_SCHEMAS
from slowscope.sources import dataset


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_path(spark: SparkSession, dataset_dir: str, name: str) -> str | None:
    """Path of a plain (unversioned) table of a dataset folder, or None."""
    base = dataset_dir.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        if _exists(spark, candidate):
            return candidate
    return None


# Tables whose rows are replaced per file on re-ingest, and the column naming the file.
FILE_KEYED = {"slow_queries": "file_id", "authentications": "file_id", "connections": "file_id", "quarantine": "file_name"}
EVENT_TABLES = ("slow_queries", "authentications", "connections")


def read_versions(spark: SparkSession, dataset_dir: str, name: str, schema: str | StructType, versions: list[str]) -> DataFrame:
    """Rows that the given versions wrote to a table, with ``version`` and its ``place`` in the list (from 1).

    All versions are one scan, however many there are; days of event tables are partitions of it.
    """
    folder = f"{dataset_dir.rstrip('/')}/{name}"
    written = set(dataset.names_in(spark, folder))
    paths = [f"{folder}/version={v}" for v in versions if f"version={v}" in written]
    place = F.array_position(F.split(F.lit(" ".join(versions)), " "), F.col("version")).alias("place")
    if not paths:
        return spark.createDataFrame([], schema).select("*", F.lit("").alias("version"), F.lit(0).cast("bigint").alias("place"))
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    partitions = [StructField("version", StringType())] + ([StructField("event_date", DateType())] if name in EVENT_TABLES else [])
    return spark.read.schema(StructType(fields.fields + partitions)).option("basePath", folder).parquet(*paths).select("*", place)


def covered_files(spark: SparkSession, dataset_dir: str, versions: list[str], key: str) -> DataFrame:
    """For every replaced file, by ``file_id`` or ``file_name``, the place of the last version that replaces its rows."""
    covered = read_versions(spark, dataset_dir, "covered", "file_id bigint, file_name string", versions)
    return covered.groupBy(key).agg(F.max("place").alias("since"))


def expired(epoch: int) -> Column:
    """Whether an event is dated and older than ``epoch``."""
    return F.coalesce((F.col("ts_epoch") > 0) & (F.col("ts_epoch") < epoch), F.lit(False))


def archived(spark: SparkSession, dataset_dir: str, run: dataset.Commit, by_day: bool) -> Column:
    """Whether a row was moved to the archive by ``run``. Whole days before it are told by their partition and not opened."""
    seen = F.split(F.lit(" ".join(dataset.contained_versions(spark, dataset_dir, run.version))), " ")
    then = F.col("version").isNull() | F.array_contains(seen, F.col("version"))
    whole_day = F.coalesce((F.col("event_date") > F.lit("1970-01-01").cast("date")) & (F.col("event_date") < F.date_from_unix_date(F.lit(run.before // 86400))), F.lit(False))
    return then & ((whole_day | expired(run.before)) if by_day else expired(run.before))


def removed_files(spark: SparkSession, dataset_dir: str, versions: list[str]) -> DataFrame:
    """Ids of the files that clean-ups removed in the given versions."""
    return read_versions(spark, dataset_dir, "removed", "file_id bigint", versions).select("file_id").distinct()


def without_removed(spark: SparkSession, dataset_dir: str, rows: DataFrame, live: list[dataset.Commit]) -> DataFrame:
    """Leave out rows of removed files, unless their version is one that the clean-up had not seen."""
    for c in live:
        if c.note == dataset.COPIES:
            seen = F.split(F.lit(" ".join(dataset.contained_versions(spark, dataset_dir, c.version))), " ")
            gone = removed_files(spark, dataset_dir, [c.version]).withColumn("gone", F.lit(True))
            later = F.col("version").isNotNull() & ~F.array_contains(seen, F.col("version"))
            rows = rows.join(gone, "file_id", "left").where(F.col("gone").isNull() | later).drop("gone")
    return rows


def _read_live(spark: SparkSession, dataset_dir: str, name: str, live: list[dataset.Commit], only: set[str] | None) -> DataFrame:
    """Live rows of a table: written by a version that no later one replaces, and not archived since."""
    schema = TABLE_SCHEMAS[name]
    versions = [c.version for c in live]
    rows = read_versions(spark, dataset_dir, name, schema, versions if only is None else [v if v in only else "-" for v in versions])
    start = None if live and live[0].note == dataset.BASE else dataset.origin(spark, dataset_dir)
    if start:
        rows = read_table(spark, start, name).withColumn("place", F.lit(0).cast("bigint")).withColumn("version", F.lit(None).cast("string")).unionByName(rows, allowMissingColumns=True)
    if name in EVENT_TABLES:
        for c in live:
            if c.before is not None:
                rows = rows.where(~archived(spark, dataset_dir, c, "event_date" in rows.columns))
    if name in EVENT_TABLES or name == "source_files":
        rows = without_removed(spark, dataset_dir, rows, live)
    key = FILE_KEYED.get(name)
    if key and (start or len(versions) > 1):
        since = covered_files(spark, dataset_dir, versions, key)
        rows = rows.join(since, key, "left").where(F.col("place") >= F.coalesce("since", F.lit(0))).drop("since")
    if name == "source_files" and len(versions) > 1:
        rows = rows.dropDuplicates(["file_id"])  # ingests of one new file at the same time both list it
    return rows.select(*schema.names, *[c for c in ("event_date", "version") if c in rows.columns])


def read_table(
    spark: SparkSession, dataset_dir: str, name: str, committed: list[dataset.Commit] | None = None, only: set[str] | None = None, with_version: bool = False
) -> DataFrame:
    """Read table ``name`` of a dataset with its declared schema.

    A versioned dataset (written by the ingest) is read as its live rows,
    otherwise the plain table. ``committed`` fixes the commits to read, for reads
    that must agree; ``only`` names the versions whose files are opened, for readers that know where their rows are.
    ``with_version`` adds the ``version`` that wrote each row, null for rows from elsewhere.
    """
    schema = TABLE_SCHEMAS[name]
    live = dataset.live_commits(spark, dataset_dir, committed)
    if live or dataset.origin(spark, dataset_dir):
        rows = _read_live(spark, dataset_dir, name, live, only)
        return rows if with_version else rows.drop("version")
    path = table_path(spark, dataset_dir, name)
    if path is None:
        return spark.createDataFrame([], schema)
    # A declared read schema fills columns missing from older files with
    # null and widens INT ids to BIGINT, without merging every file footer.
    rows = spark.read.schema(schema).parquet(path)
    return rows.withColumn("version", F.lit(None).cast("string")) if with_version else rows


def slow_queries(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_table(spark, dataset_dir, "slow_queries")


def authentications(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_table(spark, dataset_dir, "authentications")


def connections(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_table(spark, dataset_dir, "connections")


def source_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_table(spark, dataset_dir, "source_files")


def log_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_table(spark, dataset_dir, "log_lines")


def currentop_snapshots(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_table(spark, dataset_dir, "currentop_snapshots")
