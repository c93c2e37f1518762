"""Trend view: select the heaviest patterns, then their time series and executions.

Selection aggregates once and keeps a bounded top-N (``summary_limit``).
The selected keys are a proven-size set, so the executions are filtered
with a broadcast left-semi join instead of an ``IN`` list built on the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from slowscope.functions.common import fingerprints, label_of, sum_long, with_texts
from slowscope.functions.filters import SlowQueryFilter
from slowscope.functions.timefmt import iso_utc_from_epoch
from slowscope.operators.patterns import normalise

ORDERABLE = ("execution_count", "avg_duration_ms", "max_duration_ms", "total_duration_ms")


def trend_key(grouping: str) -> Column:
    """Group key over normalised values."""
    if grouping == "query_hash":
        return F.col("query_hash")
    if grouping == "namespace":
        return F.col("namespace")
    return F.concat_ws("::", "namespace", "plan_summary", "query_hash")


def trend_rows(slow: DataFrame, grouping: str = "pattern_key", flt: SlowQueryFilter | None = None) -> DataFrame:
    """Filtered ('all' or blank meaning unset), normalised rows with their group key."""
    flt = (flt or SlowQueryFilter()).without_all()
    return normalise(flt.apply(slow)).withColumn("group_key", trend_key(grouping))


LABELS = ["namespace", "database", "collection", "operation", "plan_summary", "query_hash"]


def _heaviest_first(order_by: str, order_dir: str) -> list[Column]:
    order_by = order_by if order_by in ORDERABLE else "total_duration_ms"
    first = F.col(order_by).asc() if str(order_dir).lower() == "asc" else F.col(order_by).desc()
    return [first, F.col("total_duration_ms").desc(), F.col("group_key").asc()]


def heaviest_groups(
    slow: DataFrame,
    grouping: str = "pattern_key",
    order_by: str = "total_duration_ms",
    order_dir: str = "desc",
    summary_limit: int = 500,
    flt: SlowQueryFilter | None = None,
) -> DataFrame:
    """Keys and measures of the groups chosen for the trend view, without any text but the key."""
    return (
        trend_rows(slow, grouping, flt)
        .groupBy("group_key")
        .agg(
            *fingerprints(LABELS),
            F.count(F.lit(1)).alias("execution_count"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.min("duration_ms").alias("min_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
            sum_long("duration_ms").alias("total_duration_ms"),
            sum_long("docs_examined").alias("docs_examined"),
            sum_long("docs_returned").alias("docs_returned"),
        )
        .orderBy(*_heaviest_first(order_by, order_dir))
        .limit(summary_limit)
    )


def query_trend_patterns(
    slow: DataFrame,
    grouping: str = "pattern_key",
    order_by: str = "total_duration_ms",
    order_dir: str = "desc",
    summary_limit: int = 500,
    flt: SlowQueryFilter | None = None,
) -> DataFrame:
    """The heaviest groups for the trend view, with MIXED labels and a slowest sample."""
    groups = heaviest_groups(slow, grouping, order_by, order_dir, summary_limit, flt)
    slowest = F.col("duration_ms").eqNullSafe(F.col("_group.max_duration_ms"))
    texts = [*[label_of(c) for c in LABELS], F.max("query_text").alias("sample_query")]
    qh = F.col("query_hash")
    return (
        with_texts(groups, trend_rows(slow, grouping, flt), ["group_key"], slowest, texts)
        .select(
            "group_key", *LABELS, "execution_count", "avg_duration_ms", "min_duration_ms", "max_duration_ms",
            "total_duration_ms", "docs_examined", "docs_returned", "sample_query",
            ((F.length(qh) > 10) & qh.rlike("^[0-9A-Fa-f]+$")).alias("synthetic_hash"),
        )
        .orderBy(*_heaviest_first(order_by, order_dir))
    )


QUERY_TREND_PATTERNS_SQL = """
WITH n AS (
  SELECT *,
    CASE WHEN namespace IS NULL OR namespace = '' THEN 'unknown.unknown' ELSE namespace END AS n_namespace,
    CASE WHEN database IS NULL OR database = '' THEN 'unknown' ELSE database END AS n_database,
    CASE WHEN collection IS NULL OR collection = '' THEN 'unknown' ELSE collection END AS n_collection,
    CASE WHEN operation IS NULL OR operation = '' THEN 'unknown' ELSE operation END AS n_operation,
    CASE WHEN plan_summary IS NULL OR plan_summary = '' THEN 'None' ELSE plan_summary END AS n_plan_summary,
    CASE WHEN query_hash IS NULL OR query_hash = '' THEN 'unknown' ELSE query_hash END AS n_query_hash
  FROM slow_queries
)
SELECT *, length(query_hash) > 10 AND regexp_full_match(query_hash, '[0-9A-Fa-f]+') AS synthetic_hash
FROM (
SELECT n_namespace || '::' || n_plan_summary || '::' || n_query_hash AS group_key,
  CASE WHEN MIN(n_namespace) = MAX(n_namespace) THEN MIN(n_namespace) ELSE 'MIXED' END AS namespace,
  CASE WHEN MIN(n_database) = MAX(n_database) THEN MIN(n_database) ELSE 'MIXED' END AS database,
  CASE WHEN MIN(n_collection) = MAX(n_collection) THEN MIN(n_collection) ELSE 'MIXED' END AS collection,
  CASE WHEN MIN(n_operation) = MAX(n_operation) THEN MIN(n_operation) ELSE 'MIXED' END AS operation,
  CASE WHEN MIN(n_plan_summary) = MAX(n_plan_summary) THEN MIN(n_plan_summary) ELSE 'MIXED' END AS plan_summary,
  CASE WHEN MIN(n_query_hash) = MAX(n_query_hash) THEN MIN(n_query_hash) ELSE 'MIXED' END AS query_hash,
  COUNT(*) AS execution_count, AVG(duration_ms) AS avg_duration_ms, MIN(duration_ms) AS min_duration_ms,
  MAX(duration_ms) AS max_duration_ms, CAST(SUM(duration_ms) AS BIGINT) AS total_duration_ms,
  CAST(SUM(docs_examined) AS BIGINT) AS docs_examined, CAST(SUM(docs_returned) AS BIGINT) AS docs_returned,
  arg_max(query_text, (duration_ms, query_text)) AS sample_query
FROM n GROUP BY 1
) g
ORDER BY total_duration_ms DESC, total_duration_ms DESC, group_key
LIMIT 500
"""


def _selected_rows(rows: DataFrame, selected: DataFrame) -> DataFrame:
    # The selection holds at most summary_limit keys: a proven bound, safe to broadcast.
    return rows.join(F.broadcast(selected.select("group_key")), on="group_key", how="left_semi")


def pattern_time_buckets(slow: DataFrame, bucket_minutes: int = 60, grouping: str = "pattern_key", **kwargs) -> DataFrame:
    """Per selected pattern and fixed-width time bucket: counts, durations and labels."""
    rows = trend_rows(slow, grouping, kwargs.get("flt"))
    selected = heaviest_groups(slow, grouping=grouping, **kwargs)
    width = 60 * max(1, int(bucket_minutes))
    b = (
        _selected_rows(rows.where(F.col("ts_epoch").isNotNull()), selected)
        .groupBy("group_key", F.floor(F.col("ts_epoch") / F.lit(width)).cast("bigint").alias("bucket"))
        .agg(
            F.min("ts_epoch").alias("bucket_start_epoch"),
            F.max("ts_epoch").alias("bucket_end_epoch"),
            F.count(F.lit(1)).alias("execution_count"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
            sum_long("duration_ms").alias("total_duration_ms"),
            F.min("namespace").alias("namespace"),
            F.min("operation").alias("operation"),
            F.min("plan_summary").alias("plan_summary"),
            F.min("query_hash").alias("query_hash"),
        )
    )
    return b.select(
        "group_key", "bucket", "bucket_start_epoch", "bucket_end_epoch",
        iso_utc_from_epoch("bucket_start_epoch").alias("bucket_start"),
        iso_utc_from_epoch("bucket_end_epoch").alias("bucket_end"),
        "execution_count", "avg_duration_ms", "max_duration_ms", "total_duration_ms",
        "namespace", "operation", "plan_summary", "query_hash",
    )


def execution_order():
    return [F.col("ts_epoch").asc_nulls_last(), F.col("file_id").asc(), F.col("line_number").asc()]


def selected_pattern_executions(
    slow: DataFrame, execution_limit: int = 2000, grouping: str = "pattern_key", **kwargs
) -> DataFrame:
    """Executions of the selected patterns, oldest first."""
    rows = trend_rows(slow, grouping, kwargs.get("flt"))
    selected = heaviest_groups(slow, grouping=grouping, **kwargs)
    return (
        _selected_rows(rows, selected)
        .orderBy(*execution_order())
        .limit(execution_limit)
        .select(
            "group_key", "timestamp", "ts_epoch", "duration_ms", "docs_examined", "docs_returned",
            "namespace", "operation", "plan_summary", "query_hash", "file_id", "line_number",
        )
    )


def trend_scatter_rows(slow: DataFrame, execution_limit: int = 2000, grouping: str = "pattern_key", **kwargs) -> DataFrame:
    """Selected executions next to their pattern's mean duration and hash."""
    execs = selected_pattern_executions(slow, execution_limit, grouping, **kwargs)
    selected = query_trend_patterns(slow, grouping=grouping, **kwargs).select(
        "group_key",
        F.col("avg_duration_ms").alias("pattern_avg_duration_ms"),
        F.col("query_hash").alias("pattern_query_hash"),
    )
    avg = F.col("pattern_avg_duration_ms")
    return (
        execs.join(F.broadcast(selected), on="group_key", how="left")
        .select(
            "group_key", "ts_epoch", "duration_ms", "file_id", "line_number",
            "pattern_avg_duration_ms", "pattern_query_hash",
            F.when(avg != 0, F.col("duration_ms") / avg).alias("ratio"),
        )
        .orderBy(*execution_order())
    )


def last_executions_per_pattern(
    slow: DataFrame, n: int = 20, grouping: str = "pattern_key", flt: SlowQueryFilter | None = None
) -> DataFrame:
    """The n most recent executions of every group.

    ``row_number() <= n`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so each task forwards at most n rows per group: a hot
    group never arrives whole at one reducer.
    """
    w = Window.partitionBy("group_key").orderBy(
        F.col("ts_epoch").desc_nulls_last(), F.col("file_id").asc(), F.col("line_number").asc()
    )
    return (
        trend_rows(slow, grouping, flt)
        .withColumn("recent_rank", F.row_number().over(w))
        .where(F.col("recent_rank") <= n)
        .select(
            "group_key", F.col("recent_rank").cast("int").alias("recent_rank"), "timestamp", "ts_epoch",
            "duration_ms", "docs_examined", "query_text", "file_id", "line_number",
        )
    )


def trend_page_stats(patterns: DataFrame) -> DataFrame:
    """Headline numbers over the selected trend patterns."""
    total_exec = sum_long("execution_count")
    total_dur = sum_long("total_duration_ms")
    return patterns.agg(
        total_exec.alias("total_executions"),
        total_dur.alias("total_duration_ms"),
        F.coalesce(F.sum("total_duration_ms") / F.sum("execution_count"), F.lit(0.0)).cast("double").alias("weighted_avg_duration_ms"),
        F.max("max_duration_ms").alias("max_duration_ms"),
        F.count(F.lit(1)).alias("unique_patterns"),
        F.count_distinct("namespace").alias("unique_namespaces"),
        F.count_distinct("operation").alias("unique_operations"),
    )


TREND_ROWS_SQL = """
SELECT *,
  CASE WHEN namespace IS NULL OR namespace = '' THEN 'unknown.unknown' ELSE namespace END AS n_namespace,
  CASE WHEN operation IS NULL OR operation = '' THEN 'unknown' ELSE operation END AS n_operation,
  CASE WHEN plan_summary IS NULL OR plan_summary = '' THEN 'None' ELSE plan_summary END AS n_plan_summary,
  CASE WHEN query_hash IS NULL OR query_hash = '' THEN 'unknown' ELSE query_hash END AS n_query_hash,
  (CASE WHEN namespace IS NULL OR namespace = '' THEN 'unknown.unknown' ELSE namespace END) || '::' ||
  (CASE WHEN plan_summary IS NULL OR plan_summary = '' THEN 'None' ELSE plan_summary END) || '::' ||
  (CASE WHEN query_hash IS NULL OR query_hash = '' THEN 'unknown' ELSE query_hash END) AS group_key
FROM slow_queries
"""

LAST_EXECUTIONS_PER_PATTERN_SQL = f"""
WITH n AS ({TREND_ROWS_SQL})
SELECT group_key, CAST(recent_rank AS INTEGER) AS recent_rank, timestamp, ts_epoch, duration_ms, docs_examined,
       query_text, file_id, line_number
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY group_key ORDER BY ts_epoch DESC NULLS LAST, file_id, line_number) AS recent_rank FROM n)
WHERE recent_rank <= 20
"""

SELECTED_KEYS_SQL = """
SELECT group_key FROM n GROUP BY group_key ORDER BY SUM(duration_ms) DESC, group_key LIMIT 500
"""

SELECTED_PATTERN_EXECUTIONS_SQL = f"""
WITH n AS ({TREND_ROWS_SQL}), k AS ({SELECTED_KEYS_SQL})
SELECT group_key, timestamp, ts_epoch, duration_ms, docs_examined, docs_returned, n_namespace AS namespace,
       n_operation AS operation, n_plan_summary AS plan_summary, n_query_hash AS query_hash, file_id, line_number
FROM n WHERE group_key IN (SELECT group_key FROM k)
ORDER BY ts_epoch ASC NULLS LAST, file_id, line_number
LIMIT 2000
"""

TREND_PAGE_STATS_SQL = f"""
WITH n AS ({TREND_ROWS_SQL}), k AS ({SELECTED_KEYS_SQL}),
g AS (
  SELECT group_key,
         CASE WHEN MIN(n_namespace) = MAX(n_namespace) THEN MIN(n_namespace) ELSE 'MIXED' END AS namespace,
         CASE WHEN MIN(n_operation) = MAX(n_operation) THEN MIN(n_operation) ELSE 'MIXED' END AS operation,
         COUNT(*) AS execution_count, SUM(duration_ms) AS total_duration_ms, MAX(duration_ms) AS max_duration_ms
  FROM n WHERE group_key IN (SELECT group_key FROM k) GROUP BY group_key
)
SELECT CAST(COALESCE(SUM(execution_count), 0) AS BIGINT) AS total_executions,
       CAST(COALESCE(SUM(total_duration_ms), 0) AS BIGINT) AS total_duration_ms,
       CAST(COALESCE(SUM(total_duration_ms) / SUM(execution_count), 0) AS DOUBLE) AS weighted_avg_duration_ms,
       MAX(max_duration_ms) AS max_duration_ms, COUNT(*) AS unique_patterns,
       COUNT(DISTINCT namespace) AS unique_namespaces, COUNT(DISTINCT operation) AS unique_operations
FROM g
"""

PATTERN_TIME_BUCKETS_SQL = f"""
WITH n AS ({TREND_ROWS_SQL}), k AS ({SELECTED_KEYS_SQL}),
b AS (
  SELECT group_key, CAST(floor(ts_epoch / 3600) AS BIGINT) AS bucket, MIN(ts_epoch) AS bucket_start_epoch,
         MAX(ts_epoch) AS bucket_end_epoch, COUNT(*) AS execution_count, AVG(duration_ms) AS avg_duration_ms,
         MAX(duration_ms) AS max_duration_ms, CAST(SUM(duration_ms) AS BIGINT) AS total_duration_ms,
         MIN(n_namespace) AS namespace, MIN(n_operation) AS operation, MIN(n_plan_summary) AS plan_summary,
         MIN(n_query_hash) AS query_hash
  FROM n WHERE ts_epoch IS NOT NULL AND group_key IN (SELECT group_key FROM k)
  GROUP BY group_key, CAST(floor(ts_epoch / 3600) AS BIGINT)
)
SELECT group_key, bucket, bucket_start_epoch, bucket_end_epoch,
       strftime(make_timestamp(bucket_start_epoch * 1000000), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS bucket_start,
       strftime(make_timestamp(bucket_end_epoch * 1000000), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS bucket_end,
       execution_count, avg_duration_ms, max_duration_ms, total_duration_ms, namespace, operation, plan_summary, query_hash
FROM b
"""

TREND_SCATTER_ROWS_SQL = f"""
WITH n AS ({TREND_ROWS_SQL}), k AS ({SELECTED_KEYS_SQL}),
p AS (
  SELECT group_key, AVG(duration_ms) AS pattern_avg_duration_ms,
         CASE WHEN MIN(n_query_hash) = MAX(n_query_hash) THEN MIN(n_query_hash) ELSE 'MIXED' END AS pattern_query_hash
  FROM n WHERE group_key IN (SELECT group_key FROM k) GROUP BY group_key
),
e AS (
  SELECT group_key, ts_epoch, duration_ms, file_id, line_number FROM n
  WHERE group_key IN (SELECT group_key FROM k)
  ORDER BY ts_epoch ASC NULLS LAST, file_id, line_number LIMIT 2000
)
SELECT e.group_key, e.ts_epoch, e.duration_ms, e.file_id, e.line_number, p.pattern_avg_duration_ms, p.pattern_query_hash,
       CASE WHEN p.pattern_avg_duration_ms <> 0 THEN e.duration_ms / p.pattern_avg_duration_ms END AS ratio
FROM e JOIN p USING (group_key)
ORDER BY e.ts_epoch ASC NULLS LAST, e.file_id, e.line_number
"""
