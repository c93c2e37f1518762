"""Dashboard headline numbers and top lists over user databases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowscope.functions.common import attach_row, blank_to
from slowscope.functions.filters import non_system_user_ci, timed_rows, user_database


def dashboard_slow_rows(slow: DataFrame) -> DataFrame:
    return slow.where(timed_rows() & user_database())


def dashboard_auth_rows(auth: DataFrame) -> DataFrame:
    return auth.where(timed_rows() & non_system_user_ci("user"))


def dashboard_kpis(slow: DataFrame, auth: DataFrame) -> DataFrame:
    """Exact headline counts: slow executions, distinct namespaces/databases/hashes, auth totals."""
    s = dashboard_slow_rows(slow).agg(
        F.count(F.lit(1)).alias("total_queries"),
        F.count_distinct("namespace").alias("unique_namespaces"),
        F.count_distinct("database").alias("unique_databases"),
        F.count_distinct("query_hash").alias("unique_patterns"),
        F.coalesce(F.avg("duration_ms"), F.lit(0.0)).alias("avg_duration_ms"),
        F.count(F.when(F.col("plan_summary") == "COLLSCAN", 1)).alias("collscan_count"),
    )
    a = dashboard_auth_rows(auth).agg(
        F.count(F.lit(1)).alias("total_authentications"),
        F.count_distinct("remote_address").alias("unique_ips"),
        F.count_distinct("user").alias("unique_users"),
        F.count_distinct("mechanism").alias("auth_methods"),
    )
    return attach_row(s, a)


DASHBOARD_KPIS_SQL = """
WITH s AS (
  SELECT COUNT(*) AS total_queries, COUNT(DISTINCT namespace) AS unique_namespaces,
         COUNT(DISTINCT database) AS unique_databases, COUNT(DISTINCT query_hash) AS unique_patterns,
         COALESCE(AVG(duration_ms), 0.0) AS avg_duration_ms,
         COUNT(*) FILTER (WHERE plan_summary = 'COLLSCAN') AS collscan_count
  FROM slow_queries
  WHERE ts_epoch IS NOT NULL AND ts_epoch > 0 AND database IS NOT NULL
    AND database NOT IN ('admin', 'local', 'config', '$external', 'unknown')
), a AS (
  SELECT COUNT(*) AS total_authentications, COUNT(DISTINCT remote_address) AS unique_ips,
         COUNT(DISTINCT "user") AS unique_users, COUNT(DISTINCT mechanism) AS auth_methods
  FROM authentications
  WHERE ts_epoch IS NOT NULL AND ts_epoch > 0
    AND lower(COALESCE("user", '')) NOT IN ('__system', 'admin', 'root', 'mongodb', 'system')
)
SELECT * FROM s, a
"""


def approx_dashboard_kpis(slow: DataFrame, auth: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Dashboard distinct counts from mergeable HLL sketches.

    A DataSketches HLL sketch keeps exact coupons while small and switches to
    registers when large (about 0.8% error at lgConfigK 14), so small counts
    stay exact and the per-task state has a fixed size however many rows a
    namespace or address holds.
    """

    def approx(c: str):
        # The sketch ignores empty strings; a fixed prefix keeps '' a countable value (null stays null).
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), F.col(c)), lg_config_k)).cast("bigint")

    s = dashboard_slow_rows(slow).agg(
        F.count(F.lit(1)).alias("total_queries"),
        approx("namespace").alias("unique_namespaces"),
        approx("database").alias("unique_databases"),
        approx("query_hash").alias("unique_patterns"),
    )
    a = dashboard_auth_rows(auth).agg(
        F.count(F.lit(1)).alias("total_authentications"),
        approx("remote_address").alias("unique_ips"),
        approx("user").alias("unique_users"),
    )
    return attach_row(s, a)


def dashboard_top_namespaces(slow: DataFrame, limit: int = 10) -> DataFrame:
    """Busiest stored namespaces with mean duration and scan counts."""
    return (
        dashboard_slow_rows(slow)
        .groupBy(F.col("namespace").alias("raw_namespace"))
        .agg(
            F.count(F.lit(1)).alias("query_count"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.count(F.when(F.col("plan_summary") == "COLLSCAN", 1)).alias("collscan_count"),
            F.count(F.when(F.upper("plan_summary").contains("IXSCAN"), 1)).alias("ixscan_count"),
        )
        .withColumn("namespace", blank_to("raw_namespace", "unknown"))
        .orderBy(F.col("query_count").desc(), F.col("namespace").asc(), F.col("raw_namespace").asc_nulls_last())
        .limit(limit)
        .select("namespace", "query_count", "avg_duration_ms", "collscan_count", "ixscan_count")
    )


DASHBOARD_TOP_NAMESPACES_SQL = """
SELECT CASE WHEN namespace IS NULL OR namespace = '' THEN 'unknown' ELSE namespace END AS namespace,
       COUNT(*) AS query_count, AVG(duration_ms) AS avg_duration_ms,
       COUNT(*) FILTER (WHERE plan_summary = 'COLLSCAN') AS collscan_count,
       COUNT(*) FILTER (WHERE upper(plan_summary) LIKE '%IXSCAN%') AS ixscan_count
FROM slow_queries
WHERE ts_epoch IS NOT NULL AND ts_epoch > 0 AND database IS NOT NULL
  AND database NOT IN ('admin', 'local', 'config', '$external', 'unknown')
GROUP BY slow_queries.namespace
ORDER BY query_count DESC, 1 ASC, slow_queries.namespace ASC NULLS LAST
LIMIT 10
"""


def dashboard_top_patterns(slow: DataFrame, limit: int = 10) -> DataFrame:
    """Slowest (query_hash, namespace) pairs by mean duration."""
    return (
        dashboard_slow_rows(slow)
        .groupBy("query_hash", F.col("namespace").alias("raw_namespace"))
        .agg(F.count(F.lit(1)).alias("executions"), F.avg("duration_ms").alias("avg_duration_ms"))
        .withColumn("namespace", blank_to("raw_namespace", "unknown"))
        .orderBy(
            F.col("avg_duration_ms").desc(),
            F.col("executions").desc(),
            F.col("query_hash").asc_nulls_last(),
            F.col("namespace").asc(),
            F.col("raw_namespace").asc_nulls_last(),
        )
        .limit(limit)
        .select("query_hash", "namespace", "executions", "avg_duration_ms")
    )


DASHBOARD_TOP_PATTERNS_SQL = """
SELECT query_hash, CASE WHEN namespace IS NULL OR namespace = '' THEN 'unknown' ELSE namespace END AS namespace,
       COUNT(*) AS executions, AVG(duration_ms) AS avg_duration_ms
FROM slow_queries
WHERE ts_epoch IS NOT NULL AND ts_epoch > 0 AND database IS NOT NULL
  AND database NOT IN ('admin', 'local', 'config', '$external', 'unknown')
GROUP BY query_hash, slow_queries.namespace
ORDER BY avg_duration_ms DESC, executions DESC, query_hash ASC NULLS LAST, 2 ASC, slow_queries.namespace ASC NULLS LAST
LIMIT 10
"""
