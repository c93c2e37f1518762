"""When and why slow-query load changed: spikes, their causes, and patterns before and after a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowscope.operators.sequence import in_order, running

HOUR, DAY = 3600, 86400


def _hourly(slow: DataFrame, *keys: str) -> DataFrame:
    """Executions and duration per hour and ``keys``, of rows with a time."""
    hour = F.expr(f"ts_epoch - ts_epoch % {HOUR}").alias("hour_start")
    return slow.where("ts_epoch > 0").groupBy(*keys, hour).agg(F.count(F.lit(1)).alias("executions"), F.sum("duration_ms").cast("bigint").alias("total_duration_ms"))


def load_spikes(slow: DataFrame, factor: float = 3) -> DataFrame:
    """Hours in which a namespace took more than ``factor`` times the mean hour of the 24 before; hours without rows count as 0."""
    day_before = Window.partitionBy("namespace").orderBy("hour_start").rangeBetween(-DAY, -HOUR)
    hours = _hourly(slow, "namespace").withColumn("previous_day_ms", F.sum("total_duration_ms").over(day_before))
    return hours.where((F.col("previous_day_ms") > 0) & (24 * F.col("total_duration_ms") > factor * F.col("previous_day_ms")))


LOAD_SPIKES_SQL = """
WITH h AS (SELECT namespace, ts_epoch - ts_epoch % 3600 AS hour_start, count(*) AS executions, CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms
           FROM slow_queries WHERE ts_epoch > 0 GROUP BY ALL),
     p AS (SELECT h.*, (SELECT CAST(sum(b.total_duration_ms) AS BIGINT) FROM h b WHERE b.namespace IS NOT DISTINCT FROM h.namespace
                        AND b.hour_start >= h.hour_start - 86400 AND b.hour_start < h.hour_start) AS previous_day_ms FROM h)
SELECT * FROM p WHERE previous_day_ms > 0 AND 24 * total_duration_ms > 3 * previous_day_ms
"""


def explain_load_spikes(slow: DataFrame, factor: float = 3) -> DataFrame:
    """For every spike the query hashes of that hour and the day before, ranked by how far each exceeds its usual hour."""
    # A spike looks at 25 hours, so it is matched by equal hours instead of a range.
    hours = F.explode(F.sequence(F.col("hour_start") - DAY, F.col("hour_start"), F.lit(HOUR))).alias("hour")
    key = lambda c: F.struct(F.col(c)).alias("ns")  # a null namespace matches itself
    spikes = load_spikes(slow, factor).select(key("namespace"), F.col("hour_start").alias("spike"), hours)
    rows = _hourly(slow, "namespace", "query_hash").select(key("namespace"), "query_hash", F.col("hour_start").alias("hour"), "executions", "total_duration_ms").join(spikes, ["ns", "hour"])
    now = F.col("hour") == F.col("spike")
    total = lambda name, c, when: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).alias(name)
    causes = rows.groupBy("ns", F.col("spike").alias("hour_start"), "query_hash").agg(
        total("executions", "executions", now), total("total_duration_ms", "total_duration_ms", now), total("previous_day_ms", "total_duration_ms", ~now)
    )
    causes = causes.select(F.col("ns.namespace").alias("namespace"), "*", (F.col("total_duration_ms") - F.col("previous_day_ms") / 24).alias("excess_ms"), F.lit(1).alias("one")).drop("ns")
    placed = in_order(causes, "namespace", "hour_start", F.desc("excess_ms"), F.asc_nulls_last("query_hash"))
    ranked = running(placed, ["namespace", "hour_start"], cause_rank=("sum", "one"))
    return ranked.select("namespace", "hour_start", "query_hash", F.col("cause_rank").cast("int").alias("cause_rank"), "executions", "total_duration_ms", "previous_day_ms", "excess_ms")


EXPLAIN_LOAD_SPIKES_SQL = f"""
WITH spikes AS ({LOAD_SPIKES_SQL}),
     c AS (SELECT s.namespace, s.hour_start, q.query_hash,
                  count(*) FILTER (q.ts_epoch >= s.hour_start) AS executions,
                  CAST(coalesce(sum(q.duration_ms) FILTER (q.ts_epoch >= s.hour_start), 0) AS BIGINT) AS total_duration_ms,
                  CAST(coalesce(sum(q.duration_ms) FILTER (q.ts_epoch < s.hour_start), 0) AS BIGINT) AS previous_day_ms
           FROM spikes s JOIN slow_queries q ON q.namespace IS NOT DISTINCT FROM s.namespace
                AND q.ts_epoch > 0 AND q.ts_epoch >= s.hour_start - 86400 AND q.ts_epoch < s.hour_start + 3600
           GROUP BY ALL)
SELECT namespace, hour_start, query_hash,
       CAST(row_number() OVER (PARTITION BY namespace, hour_start ORDER BY total_duration_ms - previous_day_ms / 24.0 DESC, query_hash ASC NULLS LAST) AS INTEGER) AS cause_rank,
       executions, total_duration_ms, previous_day_ms, CAST(total_duration_ms - previous_day_ms / CAST(24 AS DOUBLE) AS DOUBLE) AS excess_ms
FROM c
"""


def compare_query_periods(slow: DataFrame, split_epoch: int | None = None) -> DataFrame:
    """Executions and mean duration of every query pattern before and from ``split_epoch``, and plans that are new since.

    Without ``split_epoch`` the time span is halved.
    """
    dated = slow.where("ts_epoch > 0")
    if split_epoch is None:
        low, high = dated.agg(F.min("ts_epoch"), F.max("ts_epoch")).first()
        split_epoch = ((low or 0) + (high or 0)) // 2
    named = lambda c, blank: F.coalesce(F.nullif(c, F.lit("")), F.lit(blank)).alias(c)
    after = F.col("ts_epoch") >= split_epoch
    plans = dated.groupBy(named("namespace", "unknown.unknown"), named("query_hash", "unknown"), named("plan_summary", "None")).agg(
        F.count(F.when(~after, 1)).alias("n0"), F.count(F.when(after, 1)).alias("n1"),
        F.sum(F.when(~after, F.col("duration_ms"))).alias("ms0"), F.sum(F.when(after, F.col("duration_ms"))).alias("ms1"),
    )
    patterns = plans.groupBy("namespace", "query_hash").agg(
        F.sum("n0").alias("before_executions"),
        F.sum("n1").alias("after_executions"),
        (F.sum("ms0") / F.nullif(F.sum("n0"), F.lit(0))).alias("before_avg_ms"),
        (F.sum("ms1") / F.nullif(F.sum("n1"), F.lit(0))).alias("after_avg_ms"),
        F.sort_array(F.collect_list(F.when(F.col("n0") == 0, F.col("plan_summary")))).alias("new_plans"),
    )
    ratio = F.col("after_avg_ms") / F.nullif("before_avg_ms", F.lit(0.0))
    return patterns.select("namespace", "query_hash", "before_executions", "after_executions", "before_avg_ms", "after_avg_ms", ratio.alias("change_ratio"), "new_plans")


COMPARE_QUERY_PERIODS_SQL = """
WITH d AS (SELECT coalesce(nullif(namespace, ''), 'unknown.unknown') AS namespace, coalesce(nullif(query_hash, ''), 'unknown') AS query_hash,
                  coalesce(nullif(plan_summary, ''), 'None') AS plan, duration_ms,
                  ts_epoch >= (SELECT (min(ts_epoch) + max(ts_epoch)) // 2 FROM slow_queries WHERE ts_epoch > 0) AS after
           FROM slow_queries WHERE ts_epoch > 0)
SELECT namespace, query_hash, count(*) FILTER (NOT after) AS before_executions, count(*) FILTER (after) AS after_executions,
       avg(duration_ms) FILTER (NOT after) AS before_avg_ms, avg(duration_ms) FILTER (after) AS after_avg_ms,
       avg(duration_ms) FILTER (after) / nullif(avg(duration_ms) FILTER (NOT after), 0) AS change_ratio,
       list_sort(list_filter(coalesce(list(DISTINCT plan) FILTER (after), []), lambda p: NOT list_contains(coalesce(list(DISTINCT plan) FILTER (NOT after), []), p))) AS new_plans
FROM d GROUP BY namespace, query_hash
"""
