"""Summary reports over slow-query executions.

Each report groups the stored rows once (partial aggregation runs map-side,
so only one row per group and task crosses the shuffle), then keeps a
top-k in a total order, which Spark plans as a distributed
TakeOrderedAndProject rather than a global sort.

Groupings use the stored column, so null, '' and a literal default stay
separate groups even where they share one display label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from slowscope.functions.common import at_most, blank_to, is_blank, sum_long
from slowscope.functions.filters import SlowQueryFilter


def _filtered(slow: DataFrame, flt: SlowQueryFilter | None) -> DataFrame:
    return (flt or SlowQueryFilter()).apply(slow)


def namespace_summary(slow: DataFrame, flt: SlowQueryFilter | None = None, limit: int = 50) -> DataFrame:
    """Per stored namespace: executions, mean/max duration, document totals; slowest on average first."""
    return (
        _filtered(slow, flt)
        .groupBy("namespace")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
            sum_long("docs_examined").alias("total_docs_examined"),
            sum_long("docs_returned").alias("total_docs_returned"),
        )
        .orderBy(F.col("avg_duration_ms").desc(), F.col("namespace").asc_nulls_last())
        .limit(limit)
    )


NAMESPACE_SUMMARY_SQL = """
SELECT namespace, COUNT(*) AS executions, AVG(duration_ms) AS avg_duration_ms,
       MAX(duration_ms) AS max_duration_ms,
       CAST(COALESCE(SUM(docs_examined), 0) AS BIGINT) AS total_docs_examined,
       CAST(COALESCE(SUM(docs_returned), 0) AS BIGINT) AS total_docs_returned
FROM slow_queries
GROUP BY namespace
ORDER BY avg_duration_ms DESC, namespace ASC NULLS LAST
LIMIT 50
"""


def _plan_label() -> F.Column:
    ps = F.col("plan_summary")
    return F.when(is_blank(ps) | (ps == "None"), F.lit("None")).otherwise(ps)


def plan_summary_report(slow: DataFrame, flt: SlowQueryFilter | None = None, limit: int = 50) -> DataFrame:
    """Per stored plan text: executions, mean duration, document totals; most frequent first.

    null, '' and 'None' are three groups, each labelled 'None'.
    """
    return (
        _filtered(slow, flt)
        .groupBy(F.col("plan_summary").alias("raw_plan"))
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            sum_long("docs_examined").alias("total_docs_examined"),
            sum_long("docs_returned").alias("total_docs_returned"),
        )
        .withColumn("plan_summary", F.when(is_blank("raw_plan") | (F.col("raw_plan") == "None"), "None").otherwise(F.col("raw_plan")))
        .orderBy(F.col("executions").desc(), F.col("plan_summary").asc(), F.col("raw_plan").asc_nulls_last())
        .limit(limit)
        .select("plan_summary", "executions", "avg_duration_ms", "total_docs_examined", "total_docs_returned")
    )


PLAN_SUMMARY_REPORT_SQL = """
SELECT CASE WHEN plan_summary IS NULL OR plan_summary = '' OR plan_summary = 'None' THEN 'None'
            ELSE plan_summary END AS plan_summary,
       COUNT(*) AS executions, AVG(duration_ms) AS avg_duration_ms,
       CAST(COALESCE(SUM(docs_examined), 0) AS BIGINT) AS total_docs_examined,
       CAST(COALESCE(SUM(docs_returned), 0) AS BIGINT) AS total_docs_returned
FROM slow_queries
GROUP BY slow_queries.plan_summary
ORDER BY executions DESC, 1 ASC, slow_queries.plan_summary ASC NULLS LAST
LIMIT 50
"""


def operation_mix(slow: DataFrame, flt: SlowQueryFilter | None = None) -> DataFrame:
    """Per stored operation: executions, mean and max duration; null and '' labelled 'unknown'."""
    return (
        _filtered(slow, flt)
        .groupBy(F.col("operation").alias("raw_operation"))
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
        )
        .withColumn("operation", blank_to("raw_operation", "unknown"))
        .orderBy(F.col("executions").desc(), F.col("operation").asc(), F.col("raw_operation").asc_nulls_last())
        .select("operation", "executions", "avg_duration_ms", "max_duration_ms")
    )


OPERATION_MIX_SQL = """
SELECT CASE WHEN operation IS NULL OR operation = '' THEN 'unknown' ELSE operation END AS operation,
       COUNT(*) AS executions, AVG(duration_ms) AS avg_duration_ms, MAX(duration_ms) AS max_duration_ms
FROM slow_queries
GROUP BY slow_queries.operation
ORDER BY executions DESC, 1 ASC, slow_queries.operation ASC NULLS LAST
"""

GROUPINGS = ("namespace", "query_hash", "pattern_key")


def group_key(grouping: str) -> F.Column:
    """Group key from stored values: namespace, query_hash, or namespace::plan::hash.

    concat_ws skips a null part entirely (no separator for it), so null and ''
    stay distinct keys.
    """
    if grouping == "query_hash":
        return F.col("query_hash")
    if grouping == "pattern_key":
        return F.concat_ws("::", "namespace", "plan_summary", "query_hash")
    return F.col("namespace")


def trend_summary(
    slow: DataFrame, grouping: str = "pattern_key", flt: SlowQueryFilter | None = None, limit: int | None = 50
) -> DataFrame:
    """Rank query groups by total slow-query time."""
    return (
        _filtered(slow, flt)
        .groupBy(group_key(grouping).alias("group_key"))
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
            sum_long("duration_ms").alias("total_duration_ms"),
            sum_long("docs_examined").alias("total_docs_examined"),
            sum_long("docs_returned").alias("total_docs_returned"),
        )
        .orderBy(F.col("total_duration_ms").desc(), F.col("group_key").asc_nulls_last())
        .transform(at_most, limit)
    )


TREND_SUMMARY_SQL = """
SELECT concat_ws('::', namespace, plan_summary, query_hash) AS group_key,
       COUNT(*) AS executions, AVG(duration_ms) AS avg_duration_ms, MAX(duration_ms) AS max_duration_ms,
       CAST(COALESCE(SUM(duration_ms), 0) AS BIGINT) AS total_duration_ms,
       CAST(COALESCE(SUM(docs_examined), 0) AS BIGINT) AS total_docs_examined,
       CAST(COALESCE(SUM(docs_returned), 0) AS BIGINT) AS total_docs_returned
FROM slow_queries
GROUP BY 1
ORDER BY total_duration_ms DESC, group_key ASC NULLS LAST
LIMIT 50
"""

WORKLOAD_METRICS = (
    ("docs_examined", "docs_examined"),
    ("docs_returned", "docs_returned"),
    ("duration", "duration_ms"),
    ("keys_examined", "keys_examined"),
)


def workload_top_groups(slow: DataFrame, flt: SlowQueryFilter | None = None, limit: int = 10) -> DataFrame:
    """For each workload measure, the heaviest stored (database, collection, plan) groups.

    The groups are aggregated once and ranked by every measure; each task
    sends on at most ``limit`` groups a measure.
    """
    groups = (
        _filtered(slow, flt)
        .groupBy(
            F.col("database").alias("raw_database"),
            F.col("collection").alias("raw_collection"),
            F.col("plan_summary").alias("raw_plan"),
        )
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            *[sum_long(c).alias(f"sum_{m}") for m, c in WORKLOAD_METRICS],
        )
        .withColumn("database", blank_to("raw_database", "unknown"))
        .withColumn("collection", blank_to("raw_collection", "unknown"))
        .withColumn("plan_summary", blank_to("raw_plan", "None"))
    )
    tie = [
        F.col("database").asc(),
        F.col("collection").asc(),
        F.col("plan_summary").asc(),
        F.col("raw_database").asc_nulls_last(),
        F.col("raw_collection").asc_nulls_last(),
        F.col("raw_plan").asc_nulls_last(),
    ]
    measure = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"sum_{m}").alias("metric_total")) for m, _ in WORKLOAD_METRICS]))
    measured = groups.withColumn("measure", measure).select("*", "measure.*")
    heaviest = Window.partitionBy("metric").orderBy(F.col("metric_total").desc(), *tie)
    return measured.withColumn("rank", F.row_number().over(heaviest).cast("int")).where(F.col("rank") <= limit).select(
        "metric",
        "rank",
        "database",
        "collection",
        "plan_summary",
        "metric_total",
        "executions",
        "avg_duration_ms",
        F.col("sum_docs_examined").alias("total_docs_examined"),
    )


def _workload_sql_part(metric: str, column: str) -> str:
    return f"""
SELECT '{metric}' AS metric, CAST(ROW_NUMBER() OVER (ORDER BY sum_{metric} DESC, database, collection, plan_summary,
         raw_database NULLS LAST, raw_collection NULLS LAST, raw_plan NULLS LAST) AS INTEGER) AS rank,
       database, collection, plan_summary, sum_{metric} AS metric_total, executions, avg_duration_ms,
       sum_docs_examined AS total_docs_examined
FROM g
QUALIFY rank <= 10"""


WORKLOAD_TOP_GROUPS_SQL = (
    """
WITH g AS (
  SELECT database AS raw_database, collection AS raw_collection, plan_summary AS raw_plan,
         CASE WHEN database IS NULL OR database = '' THEN 'unknown' ELSE database END AS database,
         CASE WHEN collection IS NULL OR collection = '' THEN 'unknown' ELSE collection END AS collection,
         CASE WHEN plan_summary IS NULL OR plan_summary = '' THEN 'None' ELSE plan_summary END AS plan_summary,
         COUNT(*) AS executions, AVG(duration_ms) AS avg_duration_ms,
         CAST(SUM(docs_examined) AS BIGINT) AS sum_docs_examined,
         CAST(SUM(docs_returned) AS BIGINT) AS sum_docs_returned,
         CAST(SUM(duration_ms) AS BIGINT) AS sum_duration,
         CAST(SUM(keys_examined) AS BIGINT) AS sum_keys_examined
  FROM slow_queries
  GROUP BY slow_queries.database, slow_queries.collection, slow_queries.plan_summary
)"""
    + "\nUNION ALL".join(_workload_sql_part(m, c) for m, c in WORKLOAD_METRICS)
)


def workload_totals(slow: DataFrame, flt: SlowQueryFilter | None = None) -> DataFrame:
    """One row of workload totals; zeros when no row passes."""
    return _filtered(slow, flt).agg(
        F.count(F.lit(1)).alias("executions"),
        sum_long("duration_ms").alias("total_duration_ms"),
        sum_long("docs_examined").alias("total_docs_examined"),
        sum_long("docs_returned").alias("total_docs_returned"),
        sum_long("keys_examined").alias("total_keys_examined"),
    )


WORKLOAD_TOTALS_SQL = """
SELECT COUNT(*) AS executions,
       CAST(COALESCE(SUM(duration_ms), 0) AS BIGINT) AS total_duration_ms,
       CAST(COALESCE(SUM(docs_examined), 0) AS BIGINT) AS total_docs_examined,
       CAST(COALESCE(SUM(docs_returned), 0) AS BIGINT) AS total_docs_returned,
       CAST(COALESCE(SUM(keys_examined), 0) AS BIGINT) AS total_keys_examined
FROM slow_queries
"""


def collscan_index_hints(slow: DataFrame, flt: SlowQueryFilter | None = None, limit: int = 50) -> DataFrame:
    """Full collection scans per stored (namespace, query_hash), most documents examined first."""
    return (
        _filtered(slow, flt)
        .where(F.col("plan_summary") == "COLLSCAN")
        .groupBy("namespace", "query_hash")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            sum_long("docs_examined").alias("total_docs_examined"),
            F.min("query_text").alias("sample_query"),
        )
        .orderBy(
            F.col("total_docs_examined").desc(),
            F.col("namespace").asc_nulls_last(),
            F.col("query_hash").asc_nulls_last(),
        )
        .limit(limit)
    )


COLLSCAN_INDEX_HINTS_SQL = """
SELECT namespace, query_hash, COUNT(*) AS executions, AVG(duration_ms) AS avg_duration_ms,
       CAST(COALESCE(SUM(docs_examined), 0) AS BIGINT) AS total_docs_examined,
       MIN(query_text) AS sample_query
FROM slow_queries
WHERE plan_summary = 'COLLSCAN'
GROUP BY namespace, query_hash
ORDER BY total_docs_examined DESC, namespace ASC NULLS LAST, query_hash ASC NULLS LAST
LIMIT 50
"""


def scan_type_and_pattern(plan: str = "plan_summary") -> tuple[F.Column, F.Column]:
    """Decode a plan text into (scan type, index key pattern text)."""
    p = F.col(plan)
    blank = is_blank(p) | (p == "None")
    open_at = F.instr(p, "{")
    # Position of the last '}' = length - position of '}' in the reversed text + 1.
    close_rev = F.instr(F.reverse(p), "}")
    close_at = F.length(p) - close_rev + 1
    pattern = F.when(
        (open_at > 0) & (close_rev > 0) & (close_at >= open_at),
        F.expr(f"substring({plan}, instr({plan}, '{{'), length({plan}) - instr(reverse({plan}), '}}') + 2 - instr({plan}, '{{'))"),
    )
    before_brace = F.substring_index(p, " {", 1)
    first_word = F.substring_index(before_brace, " ", 1)
    scan = (
        F.when(blank, F.lit("None"))
        .when(p == "COLLSCAN", F.lit("COLLSCAN"))
        .when(p.startswith("IXSCAN"), F.lit("IXSCAN"))
        .otherwise(first_word)
    )
    index_pattern = F.when(~blank & p.startswith("IXSCAN"), pattern)
    return scan, index_pattern


def index_usage_rollup(slow: DataFrame, flt: SlowQueryFilter | None = None) -> DataFrame:
    """Executions and durations per (namespace, scan type, index key pattern) decoded from the plan."""
    scan, pattern = scan_type_and_pattern()
    return (
        _filtered(slow, flt)
        .groupBy("namespace", scan.alias("scan_type"), pattern.alias("index_pattern"))
        .agg(
            F.count(F.lit(1)).alias("executions"),
            sum_long("duration_ms").alias("total_duration_ms"),
            F.avg("duration_ms").alias("avg_duration_ms"),
        )
    )


INDEX_USAGE_ROLLUP_SQL = """
WITH d AS (
  SELECT namespace, duration_ms,
         CASE WHEN plan_summary IS NULL OR plan_summary = '' OR plan_summary = 'None' THEN 'None'
              WHEN plan_summary = 'COLLSCAN' THEN 'COLLSCAN'
              WHEN starts_with(plan_summary, 'IXSCAN') THEN 'IXSCAN'
              ELSE split_part(split_part(plan_summary, ' {', 1), ' ', 1) END AS scan_type,
         CASE WHEN plan_summary IS NOT NULL AND plan_summary <> '' AND plan_summary <> 'None'
                   AND starts_with(plan_summary, 'IXSCAN')
                   AND strpos(plan_summary, '{') > 0 AND strpos(plan_summary, '}') > 0
                   AND length(plan_summary) - strpos(reverse(plan_summary), '}') + 1 >= strpos(plan_summary, '{')
              THEN substr(plan_summary, strpos(plan_summary, '{'),
                          length(plan_summary) - strpos(reverse(plan_summary), '}') + 2 - strpos(plan_summary, '{'))
         END AS index_pattern
  FROM slow_queries
)
SELECT namespace, scan_type, index_pattern, COUNT(*) AS executions,
       CAST(COALESCE(SUM(duration_ms), 0) AS BIGINT) AS total_duration_ms, AVG(duration_ms) AS avg_duration_ms
FROM d GROUP BY namespace, scan_type, index_pattern
"""
