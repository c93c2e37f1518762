"""Query-pattern analysis: executions grouped by normalised pattern.

A pattern is (namespace, plan_summary, query_hash, database, collection)
after blank values are given default labels. Every measure, argmin/argmax
pick and the exact median are computed in one ``groupBy().agg()``; a hot
pattern holding a third of all rows still aggregates partially on every
task before its single shuffle row per task reaches the reducer (the exact
median keeps a value->count map, bounded by distinct durations, not rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from slowscope.functions.common import attach_row, blank_to, fingerprints, label_of, page_rows, single_or, sum_long, with_texts
from slowscope.functions.filters import SlowQueryFilter, plan_class, timed_rows

PATTERN_COLUMNS = ["namespace", "plan_summary", "query_hash", "database", "collection"]

#: Columns that tell groups apart, by name of the grouping. Other pattern columns show a label where a group mixes values.
GROUPINGS = {"pattern_key": PATTERN_COLUMNS, "namespace": ["namespace"], "query_hash": ["query_hash"]}


def normalise(slow: DataFrame) -> DataFrame:
    """Give blank (null or '') values their default labels."""
    return (
        slow.withColumn("query_hash", blank_to("query_hash", "unknown"))
        .withColumn("database", blank_to("database", "unknown"))
        .withColumn("collection", blank_to("collection", "unknown"))
        .withColumn("operation", blank_to("operation", "unknown"))
        .withColumn("namespace", blank_to("namespace", "unknown.unknown"))
        .withColumn("plan_summary", blank_to("plan_summary", "None"))
    )


def pattern_key(grouping: str = "pattern_key") -> Column:
    return F.concat_ws("::", "namespace", "plan_summary", "query_hash") if grouping == "pattern_key" else F.col(grouping)


def pattern_rows(slow: DataFrame, flt: SlowQueryFilter | None = None, threshold_ms: int = 0, plan: str | None = None) -> DataFrame:
    """Timed, filtered, normalised rows (the input of every pattern report).

    A threshold above 0 keeps executions that took at least as long; ``plan`` is a plan class.
    """
    cond = timed_rows() & plan_class(plan)
    if threshold_ms > 0:
        cond = cond & (F.col("duration_ms") >= int(threshold_ms))
    return normalise((flt or SlowQueryFilter()).apply(slow.where(cond)))


def _mixed_columns(grouping: str, label: str) -> list[Column]:
    """Aggregates for the pattern columns that are no keys of the grouping."""
    return [single_or(c, label).alias(c) for c in PATTERN_COLUMNS if c not in GROUPINGS[grouping]]


def _max_by_nonnull(value: str, order: Column) -> Column:
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order))


def slow_query_patterns(
    slow: DataFrame,
    flt: SlowQueryFilter | None = None,
    page: int = 1,
    per_page: int = 100,
    grouping: str = "pattern_key",
    threshold_ms: int = 0,
    plan: str | None = None,
) -> DataFrame:
    """Pattern list with statistics, first/last seen and a slowest sample; slowest on average first."""
    keys = GROUPINGS[grouping]
    labelled = [c for c in [*PATTERN_COLUMNS, "operation"] if c not in keys]
    rows = pattern_rows(slow, flt, threshold_ms, plan)
    groups = (
        rows.groupBy(*keys)
        .agg(
            *fingerprints(labelled),
            F.count(F.lit(1)).alias("execution_count"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.min("duration_ms").alias("min_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
            sum_long("duration_ms").alias("total_duration_ms"),
            sum_long("docs_examined").alias("total_docs_examined"),
            F.avg("docs_examined").alias("avg_docs_examined"),
            sum_long("docs_returned").alias("total_docs_returned"),
            F.avg("docs_returned").alias("avg_docs_returned"),
            sum_long("keys_examined").alias("total_keys_examined"),
            F.avg("keys_examined").alias("avg_keys_examined"),
            F.min("ts_epoch").alias("first_seen_epoch"),
            F.max("ts_epoch").alias("last_seen_epoch"),
        )
        .withColumn("pattern_key", pattern_key(grouping))
    )
    order = [
        F.col("avg_duration_ms").desc(),
        F.col("execution_count").desc(),
        F.col("pattern_key").asc(),
        *[F.col(c).asc() for c in ("database", "collection") if c in keys],
    ]
    cols = [
        "pattern_key", "namespace", "plan_summary", "query_hash", "database", "collection", "operation",
        "execution_count", "avg_duration_ms", "min_duration_ms", "max_duration_ms", "total_duration_ms",
        "total_docs_examined", "avg_docs_examined", "total_docs_returned", "avg_docs_returned",
        "total_keys_examined", "avg_keys_examined", "first_seen_epoch", "last_seen_epoch",
        "first_seen", "last_seen", "sample_query",
    ]
    first, last, slowest = (
        F.col(c).eqNullSafe(F.col(f"_group.{extreme}"))
        for c, extreme in (("ts_epoch", "first_seen_epoch"), ("ts_epoch", "last_seen_epoch"), ("duration_ms", "max_duration_ms"))
    )
    texts = [
        *[label_of(c) for c in labelled],
        F.min(F.when(first, F.col("timestamp"))).alias("first_seen"),
        F.max(F.when(last, F.col("timestamp"))).alias("last_seen"),
        F.max(F.when(slowest, F.col("query_text"))).alias("sample_query"),
    ]
    paged = with_texts(page_rows(groups, order, page, per_page), rows, keys, first | last | slowest, texts)
    total = groups.agg(F.count(F.lit(1)).alias("total_groups"))
    return attach_row(paged.select(*cols), total).orderBy(*order)


NORMALISED_SLOW_SQL = """
SELECT *,
  CASE WHEN query_hash IS NULL OR query_hash = '' THEN 'unknown' ELSE query_hash END AS n_query_hash,
  CASE WHEN database IS NULL OR database = '' THEN 'unknown' ELSE database END AS n_database,
  CASE WHEN collection IS NULL OR collection = '' THEN 'unknown' ELSE collection END AS n_collection,
  CASE WHEN operation IS NULL OR operation = '' THEN 'unknown' ELSE operation END AS n_operation,
  CASE WHEN namespace IS NULL OR namespace = '' THEN 'unknown.unknown' ELSE namespace END AS n_namespace,
  CASE WHEN plan_summary IS NULL OR plan_summary = '' THEN 'None' ELSE plan_summary END AS n_plan_summary
FROM slow_queries
WHERE ts_epoch IS NOT NULL AND ts_epoch > 0
"""

SLOW_QUERY_PATTERNS_SQL = f"""
WITH n AS ({NORMALISED_SLOW_SQL}),
g AS (
  SELECT n_namespace || '::' || n_plan_summary || '::' || n_query_hash AS pattern_key,
         n_namespace AS namespace, n_plan_summary AS plan_summary, n_query_hash AS query_hash,
         n_database AS database, n_collection AS collection,
         CASE WHEN MIN(n_operation) = MAX(n_operation) THEN MIN(n_operation) ELSE 'MIXED' END AS operation,
         COUNT(*) AS execution_count, AVG(duration_ms) AS avg_duration_ms, MIN(duration_ms) AS min_duration_ms,
         MAX(duration_ms) AS max_duration_ms, CAST(SUM(duration_ms) AS BIGINT) AS total_duration_ms,
         CAST(SUM(docs_examined) AS BIGINT) AS total_docs_examined, AVG(docs_examined) AS avg_docs_examined,
         CAST(SUM(docs_returned) AS BIGINT) AS total_docs_returned, AVG(docs_returned) AS avg_docs_returned,
         CAST(SUM(keys_examined) AS BIGINT) AS total_keys_examined, AVG(keys_examined) AS avg_keys_examined,
         MIN(ts_epoch) AS first_seen_epoch, MAX(ts_epoch) AS last_seen_epoch,
         arg_min(timestamp, (ts_epoch, timestamp)) AS first_seen,
         arg_max(timestamp, (ts_epoch, timestamp)) AS last_seen,
         arg_max(query_text, (duration_ms, query_text)) AS sample_query
  FROM n GROUP BY n_namespace, n_plan_summary, n_query_hash, n_database, n_collection
)
SELECT *, (SELECT COUNT(*) FROM g) AS total_groups FROM g
ORDER BY avg_duration_ms DESC, execution_count DESC, pattern_key, database, collection
LIMIT 100
"""


def pattern_plan_breakdown(slow: DataFrame, flt: SlowQueryFilter | None = None) -> DataFrame:
    """How often each plan served each pattern, most used plan first, with its share."""
    keys = ["namespace", "database", "collection", "query_hash"]
    counts = pattern_rows(slow, flt).groupBy(*keys, "plan_summary").agg(F.count(F.lit(1)).alias("executions"))
    w_rank = Window.partitionBy(*keys).orderBy(F.col("executions").desc(), F.col("plan_summary").asc())
    w_all = Window.partitionBy(*keys)
    return counts.select(
        *keys,
        "plan_summary",
        "executions",
        F.row_number().over(w_rank).cast("int").alias("plan_rank"),
        (F.lit(100.0) * F.col("executions") / F.sum("executions").over(w_all)).alias("share_pct"),
    )


PATTERN_PLAN_BREAKDOWN_SQL = f"""
WITH n AS ({NORMALISED_SLOW_SQL}),
c AS (
  SELECT n_namespace AS namespace, n_database AS database, n_collection AS collection,
         n_query_hash AS query_hash, n_plan_summary AS plan_summary, COUNT(*) AS executions
  FROM n GROUP BY ALL
)
SELECT namespace, database, collection, query_hash, plan_summary, executions,
       CAST(ROW_NUMBER() OVER (PARTITION BY namespace, database, collection, query_hash
                               ORDER BY executions DESC, plan_summary) AS INTEGER) AS plan_rank,
       100.0 * executions / SUM(executions) OVER (PARTITION BY namespace, database, collection, query_hash) AS share_pct
FROM c
"""


def analysis_groups(
    slow: DataFrame, flt: SlowQueryFilter | None = None, grouping: str = "pattern_key", threshold_ms: int = 0, plan: str | None = None
) -> DataFrame:
    """All pattern-analysis groups with scores (before any row cut)."""
    flt = flt if flt is not None else SlowQueryFilter(exclude_system=True)
    g = (
        pattern_rows(slow, flt, threshold_ms, plan)
        .groupBy(*GROUPINGS[grouping])
        .agg(
            *_mixed_columns(grouping, "mixed"),
            single_or("operation", "mixed").alias("operation"),
            F.count(F.lit(1)).alias("execution_count"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.min("duration_ms").alias("min_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
            F.median("duration_ms").cast("double").alias("median_duration_ms"),
            sum_long("duration_ms").alias("total_duration_ms"),
            sum_long("docs_examined").alias("total_docs_examined"),
            sum_long("docs_returned").alias("total_docs_returned"),
            sum_long("keys_examined").alias("total_keys_examined"),
            F.avg("docs_examined").alias("avg_docs_examined"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            _max_by_nonnull("query_text", F.struct(F.col("duration_ms"), F.col("query_text"))).alias("slowest_query"),
        )
    )
    examined = F.col("total_docs_examined")
    sel = F.when(examined > 0, F.lit(100.0) * F.col("total_docs_returned") / examined).otherwise(F.lit(0.0))
    eff = F.when(examined > 0, F.lit(100.0) * F.col("total_keys_examined") / examined).otherwise(F.lit(0.0))
    g = g.withColumn("selectivity_pct", sel).withColumn("index_efficiency_pct", eff)
    avg = F.col("avg_duration_ms")
    s = F.col("selectivity_pct")
    potential = (
        F.when((avg > 1000) | (s < 10), "high").when((avg > 100) | (s < 50), "medium").otherwise("low")
    )
    complexity = F.least(F.lit(100.0), avg / 10 + (F.lit(100.0) - s) + F.col("execution_count") / 10)
    return (
        g.withColumn("optimization_potential", potential)
        .withColumn("complexity_score", complexity.cast("double"))
        .withColumn("pattern_key", pattern_key(grouping))
        .withColumn("query_type", F.upper("operation"))
    )


ANALYSIS_COLUMNS = [
    "pattern_key", "namespace", "database", "collection", "plan_summary", "query_hash", "query_type",
    "execution_count", "avg_duration_ms", "min_duration_ms", "max_duration_ms", "median_duration_ms",
    "total_duration_ms", "total_docs_examined", "total_docs_returned", "total_keys_examined",
    "avg_docs_examined", "selectivity_pct", "index_efficiency_pct", "optimization_potential",
    "complexity_score", "first_seen", "last_seen", "slowest_query",
]

def analysis_order(order_by: str = "total_duration_ms"):
    return [
        F.col(order_by).desc(),
        F.col("pattern_key").asc(),
        F.col("database").asc(),
        F.col("collection").asc(),
    ]


def analyze_slow_query_patterns(
    slow: DataFrame,
    flt: SlowQueryFilter | None = None,
    limit: int = 100,
    page: int = 1,
    order_by: str = "total_duration_ms",
    grouping: str = "pattern_key",
    threshold_ms: int = 0,
    plan: str | None = None,
) -> DataFrame:
    """Flagship pattern analysis: a page of ``limit`` groups, the largest ``order_by`` (any of its columns) first."""
    groups = analysis_groups(slow, flt, grouping, threshold_ms, plan)
    return page_rows(groups, analysis_order(order_by), page, limit).select(*ANALYSIS_COLUMNS)


ANALYSIS_GROUPS_SQL = f"""
WITH n AS ({NORMALISED_SLOW_SQL}
  AND database IS NOT NULL AND database NOT IN ('admin', 'local', 'config', '$external', 'unknown')),
g AS (
  SELECT n_namespace || '::' || n_plan_summary || '::' || n_query_hash AS pattern_key,
         n_namespace AS namespace, n_database AS database, n_collection AS collection,
         n_plan_summary AS plan_summary, n_query_hash AS query_hash,
         upper(CASE WHEN MIN(n_operation) = MAX(n_operation) THEN MIN(n_operation) ELSE 'mixed' END) AS query_type,
         COUNT(*) AS execution_count, AVG(duration_ms) AS avg_duration_ms, MIN(duration_ms) AS min_duration_ms,
         MAX(duration_ms) AS max_duration_ms, CAST(MEDIAN(duration_ms) AS DOUBLE) AS median_duration_ms,
         CAST(SUM(duration_ms) AS BIGINT) AS total_duration_ms,
         CAST(SUM(docs_examined) AS BIGINT) AS total_docs_examined,
         CAST(SUM(docs_returned) AS BIGINT) AS total_docs_returned,
         CAST(SUM(keys_examined) AS BIGINT) AS total_keys_examined,
         AVG(docs_examined) AS avg_docs_examined,
         MIN(timestamp) AS first_seen, MAX(timestamp) AS last_seen,
         arg_max(query_text, (duration_ms, query_text)) AS slowest_query
  FROM n GROUP BY n_namespace, n_plan_summary, n_query_hash, n_database, n_collection
),
s AS (
  SELECT *,
    CASE WHEN total_docs_examined > 0 THEN 100.0 * total_docs_returned / total_docs_examined ELSE 0.0 END AS selectivity_pct,
    CASE WHEN total_docs_examined > 0 THEN 100.0 * total_keys_examined / total_docs_examined ELSE 0.0 END AS index_efficiency_pct
  FROM g
),
a AS (
  SELECT *,
    CASE WHEN avg_duration_ms > 1000 OR selectivity_pct < 10 THEN 'high'
         WHEN avg_duration_ms > 100 OR selectivity_pct < 50 THEN 'medium' ELSE 'low' END AS optimization_potential,
    CAST(least(100.0, avg_duration_ms / 10 + (100.0 - selectivity_pct) + execution_count / 10) AS DOUBLE) AS complexity_score
  FROM s
)"""

ANALYZE_SLOW_QUERY_PATTERNS_SQL = (
    ANALYSIS_GROUPS_SQL
    + """
SELECT pattern_key, namespace, database, collection, plan_summary, query_hash, query_type, execution_count,
       avg_duration_ms, min_duration_ms, max_duration_ms, median_duration_ms, total_duration_ms,
       total_docs_examined, total_docs_returned, total_keys_examined, avg_docs_examined, selectivity_pct,
       index_efficiency_pct, optimization_potential, complexity_score, first_seen, last_seen, slowest_query
FROM a ORDER BY total_duration_ms DESC, pattern_key, database, collection LIMIT 100
"""
)


def pattern_analysis_totals(slow: DataFrame, flt: SlowQueryFilter | None = None) -> DataFrame:
    """Headline totals over all analysis groups (no row cut)."""
    g = analysis_groups(slow, flt)
    executions = sum_long("execution_count")
    return g.agg(
        F.count(F.lit(1)).alias("total_groups"),
        executions.alias("total_executions"),
        F.coalesce(F.sum("total_duration_ms") / F.sum("execution_count"), F.lit(0.0)).cast("double").alias("avg_duration_ms"),
        F.count(F.when(F.col("optimization_potential") == "high", 1)).alias("high_priority_count"),
    )


PATTERN_ANALYSIS_TOTALS_SQL = (
    ANALYSIS_GROUPS_SQL
    + """
SELECT COUNT(*) AS total_groups, CAST(COALESCE(SUM(execution_count), 0) AS BIGINT) AS total_executions,
       CAST(COALESCE(SUM(total_duration_ms) / SUM(execution_count), 0) AS DOUBLE) AS avg_duration_ms,
       COUNT(*) FILTER (WHERE optimization_potential = 'high') AS high_priority_count
FROM a
"""
)


def approx_pattern_medians(slow: DataFrame, flt: SlowQueryFilter | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate median duration per analysis group (rank error about 1/accuracy of n)."""
    flt = flt if flt is not None else SlowQueryFilter(exclude_system=True)
    return (
        pattern_rows(slow, flt)
        .groupBy(*PATTERN_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("execution_count"),
            F.percentile_approx("duration_ms", 0.5, accuracy).cast("int").alias("approx_median_duration_ms"),
        )
        .select(pattern_key().alias("pattern_key"), "database", "collection", "execution_count", "approx_median_duration_ms")
    )


def pattern_analysis_export_shape(analysis: DataFrame) -> DataFrame:
    """Nest the analysis into performance and efficiency sections, doubles rounded half-even to 2 places."""

    def r(c: str) -> Column:
        return F.bround(F.col(c).cast("double"), 2)

    return analysis.select(
        "pattern_key", "namespace", "database", "collection", "query_type", "query_hash", "plan_summary",
        "optimization_potential",
        F.struct(
            F.col("execution_count").alias("total_count"),
            r("avg_duration_ms").alias("avg_duration"),
            r("min_duration_ms").alias("min_duration"),
            r("max_duration_ms").alias("max_duration"),
            r("median_duration_ms").alias("median_duration"),
            r("total_duration_ms").alias("total_duration"),
        ).alias("performance_stats"),
        F.struct(
            r("selectivity_pct").alias("avg_selectivity"),
            r("index_efficiency_pct").alias("avg_index_efficiency"),
            r("avg_docs_examined").alias("avg_docs_examined"),
            r("complexity_score").alias("complexity_score"),
        ).alias("efficiency_metrics"),
    )


def patterns_with_plans(slow: DataFrame, flt: SlowQueryFilter | None = None, page: int = 1, per_page: int = 100) -> DataFrame:
    """The pattern list with each pattern's plans attached, most used first.

    ``plans`` is an array of (plan_summary, executions) per (namespace,
    database, collection, query_hash); its length is bounded by the number of
    plans one query shape uses, so collecting it per pattern is safe. The
    plan lists are computed for the page's patterns only (a semi-join on a
    page-sized key set).
    """
    page_rows_df = slow_query_patterns(slow, flt, page, per_page)
    keys = ["namespace", "database", "collection", "query_hash"]
    wanted = page_rows_df.select(*keys).distinct()
    counts = pattern_plan_breakdown(slow, flt).join(F.broadcast(wanted), keys, "left_semi")
    plans = counts.groupBy(*keys).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("plan_rank"), F.col("plan_summary"), F.col("executions")))),
            lambda x: F.struct(x.getField("plan_summary").alias("plan_summary"), x.getField("executions").alias("executions")),
        ).alias("plans")
    )
    return page_rows_df.join(plans, keys, "left").orderBy(
        F.col("avg_duration_ms").desc(), F.col("execution_count").desc(), "pattern_key", "database", "collection"
    )
