"""Daily rollup of slow-query load, kept beside a dataset's event tables.

A refresh compares the dataset's commits with those that the rollup was last
made from. Only days on which rows came or went since then are summed again;
the stored sums of all other days stay as they are. Refreshes are numbered, and
of two that run at the same time, the later one starts again from the other's result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.functions.common import sum_long
from slowscope.session import stored
from slowscope.sources import dataset
from slowscope.sources import tables as T

ROLLUP = (
    "day date, namespace string, query_hash string, executions bigint, total_duration_ms bigint, "
    "max_duration_ms int, docs_examined bigint, docs_returned bigint"
)
WHOLE, PART = "whole", "part"  # kinds of refreshes: of all days, of changed days


def day() -> Column:
    """UTC day of an event, null if it has no time."""
    return F.when(F.col("ts_epoch") > 0, F.date_from_unix_date(F.floor(F.col("ts_epoch") / 86400).cast("int")))


def daily_load(slow: DataFrame) -> DataFrame:
    """Executions, durations and documents per day, namespace and query hash as stored."""
    return slow.groupBy(day().alias("day"), "namespace", "query_hash").agg(
        F.count(F.lit(1)).alias("executions"),
        sum_long("duration_ms").alias("total_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        sum_long("docs_examined").alias("docs_examined"),
        sum_long("docs_returned").alias("docs_returned"),
    )


DAILY_LOAD_SQL = """
SELECT CASE WHEN ts_epoch > 0 THEN CAST(make_timestamp(ts_epoch * 1000000) AS DATE) END AS day, namespace, query_hash,
       COUNT(*) AS executions, CAST(SUM(duration_ms) AS BIGINT) AS total_duration_ms, MAX(duration_ms) AS max_duration_ms,
       CAST(SUM(docs_examined) AS BIGINT) AS docs_examined, CAST(SUM(docs_returned) AS BIGINT) AS docs_returned
FROM slow_queries
GROUP BY ALL
"""


def _refreshes(spark: SparkSession, root: str) -> list[tuple[str, str, set[str]]]:
    """Version, kind and dataset versions of each refresh since the last one of all days, in order."""
    found = []
    for name in reversed([n for n in dataset.names_in(spark, f"{root}/rollups") if n[1:].isdigit()]):
        version, kind, *seen = dataset.read_text(spark, f"{root}/rollups/{name}").split()
        found.insert(0, (version, kind, set(seen)))
        if kind == WHOLE:
            break
    return found


def changed_days(spark: SparkSession, root: str, before: list[dataset.Commit], new: list[dataset.Commit]) -> DataFrame:
    """Days on which slow-query rows came or went with the ``new`` commits.

    Rows that went are looked up in the table as it was, of which only the file ids and times are read.
    """
    added = T.read_versions(spark, root, "slow_queries", T.TABLE_SCHEMAS["slow_queries"], [c.version for c in new if not c.note])
    old = T.read_table(spark, root, "slow_queries", before)
    versions = [c.version for c in new]
    files = T.covered_files(spark, root, versions, "file_id").select("file_id").unionByName(T.removed_files(spark, root, versions))
    gone = [old.join(files, "file_id", "left_semi")] + [old.where(T.expired(c.before)) for c in new if c.before is not None]
    return reduce(DataFrame.unionByName, [rows.select(day().alias("day")) for rows in (added, *gone)]).distinct()


def _on_days(slow: DataFrame, days: DataFrame) -> DataFrame:
    """Rows on the given days. Partitions outside their range are not opened."""
    if "event_date" in slow.columns:
        first, last = days.agg(F.min(F.unix_date("day")), F.max(F.unix_date("day"))).first()
        date = lambda n: F.date_from_unix_date(F.lit(n).cast("int"))
        # Rows without a time lie in the partition of 1970-01-01 or before it.
        slow = slow.where(F.col("event_date").isNull() | (F.col("event_date") <= date(0)) | F.col("event_date").between(date(first), date(last)))
    return slow.join(days.withColumnRenamed("day", "changed"), day().eqNullSafe(F.col("changed")), "left_semi")


def refresh_daily_rollup(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Bring the stored rollup up to date with the dataset and return it.

    The first refresh sums all days, and so does the first one after a compaction,
    since older versions may be deleted from then on.
    """
    root, version = dataset_dir.rstrip("/"), dataset.new_version()
    taken = [n for n in dataset.names_in(spark, f"{root}/rollups") if n[1:].isdigit()]
    earlier, seen = _refreshes(spark, root), dataset.commits(spark, root)
    known = earlier[-1][2] if earlier else set()
    new = [c for c in seen if c.version not in known]
    if earlier and not new:
        return read_daily_rollup(spark, root)
    slow, kind = T.read_table(spark, root, "slow_queries", seen), WHOLE
    if earlier and dataset.BASE not in {c.note for c in new}:
        days, kind = stored(changed_days(spark, root, [c for c in seen if c.version in known], new), "changed-days"), PART
        days.write.parquet(f"{root}/rollup_days/version={version}")
        slow = _on_days(slow, days)
    daily_load(slow).orderBy("day", "namespace").write.parquet(f"{root}/daily_rollup/version={version}")
    number = int(taken[-1][1:]) + 1 if taken else 1
    if not dataset.publish(spark, f"{root}/rollups/n{number:09d}", " ".join([version, kind, *(c.version for c in seen)])):
        return refresh_daily_rollup(spark, root)
    return read_daily_rollup(spark, root)


def read_daily_rollup(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The stored rollup: each day as the last refresh that changed it left it."""
    root = dataset_dir.rstrip("/")
    versions = [version for version, _, _ in _refreshes(spark, root)]
    rows = T.read_versions(spark, root, "daily_rollup", ROLLUP, versions)
    days = T.read_versions(spark, root, "rollup_days", "day date", versions).groupBy(F.col("day").alias("changed")).agg(F.max("place").alias("since"))
    current = rows.join(days, F.col("day").eqNullSafe(F.col("changed")), "left").where(F.col("place") >= F.coalesce("since", F.lit(0)))
    return current.drop("place", "version", "changed", "since")
