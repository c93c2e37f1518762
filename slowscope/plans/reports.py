"""Dataset-level report runners: ``(spark, dataset_dir) -> DataFrame``.

Each function reads the tables it needs from a dataset folder and runs one
report with its default parameters (keyword arguments override them).
These are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.functions.filters import AuthFilter, ConnectionFilter, SlowQueryFilter
from slowscope.operators import access, changes, dashboard, listings, patterns, sessions, summary, timeline, trends
from slowscope.sources import tables as T


def namespace_summary(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None, limit: int = 50) -> DataFrame:
    return summary.namespace_summary(T.slow_queries(spark, dataset_dir), flt, limit)


def plan_summary_report(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None, limit: int = 50) -> DataFrame:
    return summary.plan_summary_report(T.slow_queries(spark, dataset_dir), flt, limit)


def operation_mix(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None) -> DataFrame:
    return summary.operation_mix(T.slow_queries(spark, dataset_dir), flt)


def trend_summary(spark: SparkSession, dataset_dir: str, grouping: str = "pattern_key", flt: SlowQueryFilter | None = None, limit: int = 50) -> DataFrame:
    return summary.trend_summary(T.slow_queries(spark, dataset_dir), grouping, flt, limit)


def workload_top_groups(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None, limit: int = 10) -> DataFrame:
    return summary.workload_top_groups(T.slow_queries(spark, dataset_dir), flt, limit)


def workload_totals(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None) -> DataFrame:
    return summary.workload_totals(T.slow_queries(spark, dataset_dir), flt)


def collscan_index_hints(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None, limit: int = 50) -> DataFrame:
    return summary.collscan_index_hints(T.slow_queries(spark, dataset_dir), flt, limit)


def index_usage_rollup(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None) -> DataFrame:
    return summary.index_usage_rollup(T.slow_queries(spark, dataset_dir), flt)


def slow_query_overview(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None) -> DataFrame:
    return listings.slow_query_overview(T.slow_queries(spark, dataset_dir), flt)


def recent_slow_queries(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None, limit: int = 100) -> DataFrame:
    return listings.recent_slow_queries(T.slow_queries(spark, dataset_dir), flt, limit)


def distinct_databases(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return listings.distinct_databases(T.slow_queries(spark, dataset_dir))


def distinct_namespaces(spark: SparkSession, dataset_dir: str, database: str | None = None) -> DataFrame:
    return listings.distinct_namespaces(T.slow_queries(spark, dataset_dir), database)


def slow_query_executions_page(spark: SparkSession, dataset_dir: str, **params) -> DataFrame:
    return listings.slow_query_executions_page(T.slow_queries(spark, dataset_dir), **params)


# The example hash used when none is given: the busiest server-side query hash
# is a natural default for a "show me examples" page.
def query_examples(spark: SparkSession, dataset_dir: str, query_hash: str | None = None, limit: int = 5) -> DataFrame:
    slow = T.slow_queries(spark, dataset_dir)
    if query_hash is None:
        query_hash = busiest_query_hash(slow)
    return listings.query_examples(slow, T.source_files(spark, dataset_dir), query_hash, limit)


def busiest_query_hash(slow: DataFrame) -> str:
    """The non-blank query hash with the most executions (ties: smallest hash)."""
    row = (
        slow.where(F.col("query_hash").isNotNull() & (F.col("query_hash") != ""))
        .groupBy("query_hash")
        .count()
        .orderBy(F.col("count").desc(), F.col("query_hash").asc())
        .limit(1)
        .collect()
    )
    return row[0]["query_hash"] if row else ""


def search_slow_queries(spark: SparkSession, dataset_dir: str, text: str = "orders", limit: int = 200) -> DataFrame:
    return listings.search_slow_queries(T.slow_queries(spark, dataset_dir), text, limit)


def trend_series(spark: SparkSession, dataset_dir: str, grouping: str = "namespace", flt: SlowQueryFilter | None = None, limit: int = 500) -> DataFrame:
    return listings.trend_series(T.slow_queries(spark, dataset_dir), grouping, flt, limit)


def slow_query_patterns(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None, page: int = 1, per_page: int = 100, **params) -> DataFrame:
    return patterns.slow_query_patterns(T.slow_queries(spark, dataset_dir), flt, page, per_page, **params)


def pattern_plan_breakdown(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None) -> DataFrame:
    return patterns.pattern_plan_breakdown(T.slow_queries(spark, dataset_dir), flt)


def analyze_slow_query_patterns(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None, limit: int = 100, **params) -> DataFrame:
    return patterns.analyze_slow_query_patterns(T.slow_queries(spark, dataset_dir), flt, limit, **params)


def pattern_analysis_totals(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None) -> DataFrame:
    return patterns.pattern_analysis_totals(T.slow_queries(spark, dataset_dir), flt)


def approx_pattern_medians(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None) -> DataFrame:
    return patterns.approx_pattern_medians(T.slow_queries(spark, dataset_dir), flt)


def query_trend_patterns(spark: SparkSession, dataset_dir: str, **params) -> DataFrame:
    return trends.query_trend_patterns(T.slow_queries(spark, dataset_dir), **params)


def pattern_time_buckets(spark: SparkSession, dataset_dir: str, **params) -> DataFrame:
    return trends.pattern_time_buckets(T.slow_queries(spark, dataset_dir), **params)


def selected_pattern_executions(spark: SparkSession, dataset_dir: str, **params) -> DataFrame:
    return trends.selected_pattern_executions(T.slow_queries(spark, dataset_dir), **params)


def trend_scatter_rows(spark: SparkSession, dataset_dir: str, **params) -> DataFrame:
    return trends.trend_scatter_rows(T.slow_queries(spark, dataset_dir), **params)


def last_executions_per_pattern(spark: SparkSession, dataset_dir: str, **params) -> DataFrame:
    return trends.last_executions_per_pattern(T.slow_queries(spark, dataset_dir), **params)


def trend_page_stats(spark: SparkSession, dataset_dir: str, **params) -> DataFrame:
    return trends.trend_page_stats(trends.query_trend_patterns(T.slow_queries(spark, dataset_dir), **params))


def dashboard_kpis(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return dashboard.dashboard_kpis(T.slow_queries(spark, dataset_dir), T.authentications(spark, dataset_dir))


def approx_dashboard_kpis(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return dashboard.approx_dashboard_kpis(T.slow_queries(spark, dataset_dir), T.authentications(spark, dataset_dir))


def dashboard_top_namespaces(spark: SparkSession, dataset_dir: str, limit: int = 10) -> DataFrame:
    return dashboard.dashboard_top_namespaces(T.slow_queries(spark, dataset_dir), limit)


def dashboard_top_patterns(spark: SparkSession, dataset_dir: str, limit: int = 10) -> DataFrame:
    return dashboard.dashboard_top_patterns(T.slow_queries(spark, dataset_dir), limit)


def access_top_ips(spark: SparkSession, dataset_dir: str, ip_filter: str | None = None, limit: int = 10) -> DataFrame:
    return access.access_top_ips(T.authentications(spark, dataset_dir), ip_filter, limit)


def access_top_users(spark: SparkSession, dataset_dir: str, user_filter: str | None = None, limit: int = 10) -> DataFrame:
    return access.access_top_users(T.authentications(spark, dataset_dir), user_filter, limit)


def recent_authentications(spark: SparkSession, dataset_dir: str, ip_filter: str | None = None, limit: int = 10) -> DataFrame:
    return access.recent_authentications(T.authentications(spark, dataset_dir), ip_filter, limit)


def auth_totals(spark: SparkSession, dataset_dir: str, user_filter: str | None = None) -> DataFrame:
    return access.auth_totals(T.authentications(spark, dataset_dir), user_filter)


def top_ips_from_connections(spark: SparkSession, dataset_dir: str, limit: int = 10) -> DataFrame:
    return access.top_ips_from_connections(T.connections(spark, dataset_dir), limit)


def top_users_from_slow_queries(spark: SparkSession, dataset_dir: str, limit: int = 10) -> DataFrame:
    return access.top_users_from_slow_queries(T.slow_queries(spark, dataset_dir), limit)


def auth_summary(spark: SparkSession, dataset_dir: str, flt: AuthFilter | None = None) -> DataFrame:
    return access.auth_summary(T.authentications(spark, dataset_dir), flt)


def connection_activity(spark: SparkSession, dataset_dir: str, flt: ConnectionFilter | None = None) -> DataFrame:
    return access.connection_activity(T.connections(spark, dataset_dir), flt)


def access_search(spark: SparkSession, dataset_dir: str, **params) -> DataFrame:
    return access.access_search(T.authentications(spark, dataset_dir), **params)


def access_facets(spark: SparkSession, dataset_dir: str, start_ts: int | None = None, end_ts: int | None = None) -> DataFrame:
    return access.access_facets(T.authentications(spark, dataset_dir), start_ts, end_ts)


def auth_records(spark: SparkSession, dataset_dir: str, flt: AuthFilter | None = None, limit: int = 100) -> DataFrame:
    return access.auth_records(T.authentications(spark, dataset_dir), flt, limit)


def _three(spark: SparkSession, dataset_dir: str):
    return T.slow_queries(spark, dataset_dir), T.connections(spark, dataset_dir), T.authentications(spark, dataset_dir)


def date_range(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return timeline.date_range(*_three(spark, dataset_dir))


def date_offset_map(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return timeline.date_offset_map(*_three(spark, dataset_dir))


def resolve_local_time(spark: SparkSession, dataset_dir: str, minute: str | None = None, mode: str = "start") -> DataFrame:
    """Resolve a local minute; without one, the minute of the earliest timed slow query is used."""
    slow, conns, auth = _three(spark, dataset_dir)
    if minute is None:
        first = (
            slow.where(F.col("ts_epoch") > 0)
            .orderBy(F.col("ts_epoch").asc(), F.col("timestamp").asc())
            .select(F.substring("timestamp", 1, 16).alias("m"))
            .limit(1)
            .collect()
        )
        minute = first[0]["m"] if first else "1970-01-01T00:00"
    return timeline.resolve_local_time(slow, conns, auth, minute, mode)


# --- currentOp snapshots -------------------------------------------------------------

def _snapshots(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return T.currentop_snapshots(spark, dataset_dir)


def currentop_operations(spark: SparkSession, dataset_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Operations of every readable snapshot; unreadable snapshots are written to a quarantine folder."""
    from slowscope.operators import currentop
    from slowscope.session import new_output_path

    snaps = _snapshots(spark, dataset_dir)
    target = quarantine_dir or new_output_path(spark, "currentop_quarantine")
    currentop.quarantined_snapshots(snaps).write.mode("errorifexists").parquet(target)
    return currentop.currentop_operations(snaps)


def currentop_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    from slowscope.operators import currentop

    return currentop.currentop_counts(_snapshots(spark, dataset_dir))


def currentop_durations(spark: SparkSession, dataset_dir: str) -> DataFrame:
    from slowscope.operators import currentop

    return currentop.currentop_durations(_snapshots(spark, dataset_dir))


def long_running_ops(spark: SparkSession, dataset_dir: str, threshold_s: float = 30) -> DataFrame:
    from slowscope.operators import currentop

    return currentop.long_running_ops(_snapshots(spark, dataset_dir), threshold_s)


def lock_analysis(spark: SparkSession, dataset_dir: str) -> DataFrame:
    from slowscope.operators import currentop

    return currentop.lock_analysis(_snapshots(spark, dataset_dir))


def top_ops_by_cpu(spark: SparkSession, dataset_dir: str, limit: int = 50) -> DataFrame:
    from slowscope.operators import currentop

    return currentop.top_ops_by_cpu(_snapshots(spark, dataset_dir), limit)


def currentop_hotspots(spark: SparkSession, dataset_dir: str) -> DataFrame:
    from slowscope.operators import currentop

    return currentop.currentop_hotspots(_snapshots(spark, dataset_dir))


def ops_per_client(spark: SparkSession, dataset_dir: str) -> DataFrame:
    from slowscope.operators import currentop

    return currentop.ops_per_client(_snapshots(spark, dataset_dir))


def currentop_scans(spark: SparkSession, dataset_dir: str) -> DataFrame:
    from slowscope.operators import currentop

    return currentop.currentop_scans(_snapshots(spark, dataset_dir))


def duplicate_op_shapes(spark: SparkSession, dataset_dir: str) -> DataFrame:
    from slowscope.operators import currentop

    return currentop.duplicate_op_shapes(_snapshots(spark, dataset_dir))


def currentop_recommendations(spark: SparkSession, dataset_dir: str) -> DataFrame:
    from slowscope.operators import currentop

    return currentop.currentop_recommendations(_snapshots(spark, dataset_dir))


# --- index advisor -------------------------------------------------------------------

def _advisor_slow(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None) -> DataFrame:
    """Executions to advise on. The advisor itself leaves out untimed rows and server databases."""
    return (flt or SlowQueryFilter()).apply(T.slow_queries(spark, dataset_dir))


def index_candidates(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None) -> DataFrame:
    from slowscope.operators import advisor

    return advisor.index_candidates(_advisor_slow(spark, dataset_dir, flt))


def index_suggestions(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None) -> DataFrame:
    from slowscope.operators import advisor

    return advisor.index_suggestions(_advisor_slow(spark, dataset_dir, flt))


def top_index_suggestions(spark: SparkSession, dataset_dir: str, limit: int = 10, flt: SlowQueryFilter | None = None) -> DataFrame:
    from slowscope.operators import advisor

    return advisor.top_index_suggestions(_advisor_slow(spark, dataset_dir, flt), limit)


def index_namespace_stats(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None) -> DataFrame:
    from slowscope.operators import advisor

    return advisor.index_namespace_stats(_advisor_slow(spark, dataset_dir, flt))


def index_review_rows(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None) -> DataFrame:
    from slowscope.operators import advisor

    return advisor.index_review_rows(_advisor_slow(spark, dataset_dir, flt))


def collscan_samples(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None) -> DataFrame:
    from slowscope.operators import advisor

    return advisor.collscan_samples(_advisor_slow(spark, dataset_dir, flt))


def index_advisor_summary(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None) -> DataFrame:
    from slowscope.operators import advisor

    return advisor.index_advisor_summary(_advisor_slow(spark, dataset_dir, flt))


# --- exports -------------------------------------------------------------------------

def _out(spark: SparkSession, out_dir: str | None, kind: str) -> str:
    from slowscope.session import new_output_path

    return out_dir or new_output_path(spark, kind)


def export_slow_queries(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None, limit: int = 5000, out_dir: str | None = None) -> DataFrame:
    """Newest matching executions (at most 50 000) with match count and truncation flag, written as JSON."""
    from slowscope.plans.exports import write_export

    slow = T.slow_queries(spark, dataset_dir)
    capped = max(1, min(int(limit), listings.EXPORT_CAP))
    rows = listings.export_slow_query_rows(slow, flt, capped)
    total = (flt or SlowQueryFilter()).apply(slow).agg(F.count(F.lit(1)).alias("total_matched"))
    return write_export(spark, rows, _out(spark, out_dir, "export_slow_queries"), {"filters": flt or SlowQueryFilter(), "limit": capped}, total)


def export_unique_patterns(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None, limit: int = 5000, out_dir: str | None = None) -> DataFrame:
    from slowscope.plans.exports import write_export

    slow = T.slow_queries(spark, dataset_dir)
    total = listings.unique_patterns(slow, flt, None).agg(F.count("*").alias("total_matched"))
    rows = listings.unique_patterns(slow, flt, limit)
    return write_export(spark, rows, _out(spark, out_dir, "export_unique_patterns"), {"filters": flt or SlowQueryFilter(), "limit": limit}, total)


def export_pattern_analysis(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None, limit: int = 100, out_dir: str | None = None) -> DataFrame:
    from slowscope.plans.exports import write_export

    slow = T.slow_queries(spark, dataset_dir)
    total = patterns.analysis_groups(slow, flt).agg(F.count("*").alias("total_matched"))
    rows = patterns.pattern_analysis_export_shape(patterns.analyze_slow_query_patterns(slow, flt, limit))
    return write_export(spark, rows, _out(spark, out_dir, "export_pattern_analysis"), {"filters": flt or SlowQueryFilter(exclude_system=True), "limit": limit}, total)


def export_trend_analysis(spark: SparkSession, dataset_dir: str, grouping: str = "namespace", flt: SlowQueryFilter | None = None, groups: int | None = None, executions: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Trend summary and trend series of one grouping, as one JSON export with a ``section`` column.

    All groups and executions are written unless ``groups`` or ``executions`` limits them.
    """
    from slowscope.plans.exports import write_export

    slow = T.slow_queries(spark, dataset_dir)
    summ = summary.trend_summary(slow, grouping, flt, groups)
    series = listings.trend_series(slow, grouping, flt, executions)
    cols = {
        "group_key": "string", "executions": "bigint", "avg_duration_ms": "double", "max_duration_ms": "int",
        "total_duration_ms": "bigint", "total_docs_examined": "bigint", "total_docs_returned": "bigint",
        "timestamp": "string", "ts_epoch": "bigint", "duration_ms": "int", "docs_examined": "int",
        "docs_returned": "int", "file_id": "bigint", "line_number": "int",
    }

    def shape(df: DataFrame, section: str) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in cols.items()],
        )

    rows = shape(summ, "summary").unionByName(shape(series, "series"))
    whole = summary.trend_summary(slow, grouping, flt, None).select("group_key").unionByName(listings.trend_series(slow, grouping, flt, None).select("group_key"))
    return write_export(
        spark, rows, _out(spark, out_dir, "export_trend_analysis"), {"grouping": grouping, "filters": flt or SlowQueryFilter(), "groups": groups, "executions": executions},
        whole.agg(F.count("*").alias("total_matched")), single_file=executions is not None,
    )


def export_index_advice(spark: SparkSession, dataset_dir: str, flt: SlowQueryFilter | None = None, out_dir: str | None = None) -> DataFrame:
    """Per-collection suggestions with commands, and the review rows, as one JSON export (long form)."""
    from slowscope.operators import advisor
    from slowscope.plans.exports import write_export

    slow = _advisor_slow(spark, dataset_dir, flt)
    sugg = advisor.index_suggestions(slow).select(
        F.lit("suggestion").alias("record_type"), "namespace", "rank", "spec", "index_keys", "command", "priority",
        "justification", "occurrences", "impact_score",
        F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("int").alias("line_number"),
        F.lit(None).cast("string").alias("reason"), F.lit(None).cast("string").alias("query_text"),
    )
    reviews = advisor.index_review_rows(slow).select(
        F.lit("review").alias("record_type"), "namespace", F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("spec"), F.lit(None).cast("string").alias("index_keys"),
        F.lit(None).cast("string").alias("command"), F.lit(None).cast("string").alias("priority"),
        F.lit(None).cast("string").alias("justification"), F.lit(None).cast("bigint").alias("occurrences"),
        F.lit(None).cast("bigint").alias("impact_score"), "file_id", "line_number", "reason", "query_text",
    )
    params = {"filters": replace(flt or SlowQueryFilter(), exclude_system=True), "time_filter": "ts_epoch > 0"}
    return write_export(spark, sugg.unionByName(reviews), _out(spark, out_dir, "export_index_advice"), params, single_file=False)


# --- raw log search ------------------------------------------------------------------

def default_conditions():
    """Slow-query lines planned as full scans, outside the access-control component."""
    from slowscope.operators.search import Condition

    return [
        Condition(value="slow query"),
        Condition(value="COLLSCAN", field="attr.planSummary", case_sensitive=True),
        Condition(value="ACCESS", field="c", case_sensitive=True, negate=True),
    ]


def raw_log_search(spark: SparkSession, dataset_dir: str, text: str | None = "collscan", regex: str | None = None, **params) -> DataFrame:
    from slowscope.operators import search

    return search.raw_log_search(T.log_lines(spark, dataset_dir), text=text, regex=regex, **params)


def multi_condition_log_search(spark: SparkSession, dataset_dir: str, conditions=None, start_ts=None, end_ts=None, limit: int = 100) -> DataFrame:
    from slowscope.operators import search

    conds = conditions if conditions is not None else default_conditions()
    return search.multi_condition_log_search(T.log_lines(spark, dataset_dir), conds, start_ts, end_ts, limit)


def export_log_search(spark: SparkSession, dataset_dir: str, conditions=None, start_ts=None, end_ts=None, limit: int = 5000, out_dir: str | None = None) -> DataFrame:
    """Multi-condition search written as JSON with its conditions, returned count and truncation flag."""
    from slowscope.operators import search
    from slowscope.plans.exports import write_export

    conds = conditions if conditions is not None else default_conditions()
    lines = T.log_lines(spark, dataset_dir)
    capped = search.clamp_limit(limit)
    rows = search.multi_condition_log_search(lines, conds, start_ts, end_ts, capped)
    total = search.multi_condition_matches(lines, conds, start_ts, end_ts).agg(F.count(F.lit(1)).alias("total_matched"))
    params = {"conditions": conds, "start_ts": start_ts, "end_ts": end_ts, "requested_limit": limit, "limit": capped}
    return write_export(spark, rows, _out(spark, out_dir, "export_log_search"), params, total)


def load_spikes(spark: SparkSession, dataset_dir: str, factor: float = 3) -> DataFrame:
    return changes.load_spikes(T.slow_queries(spark, dataset_dir), factor)


def explain_load_spikes(spark: SparkSession, dataset_dir: str, factor: float = 3) -> DataFrame:
    return changes.explain_load_spikes(T.slow_queries(spark, dataset_dir), factor)


def compare_query_periods(spark: SparkSession, dataset_dir: str, split_epoch: int | None = None) -> DataFrame:
    return changes.compare_query_periods(T.slow_queries(spark, dataset_dir), split_epoch)


def connection_sessions_by_client(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return sessions.connection_sessions_by_client(T.connections(spark, dataset_dir))


def failed_login_bursts(spark: SparkSession, dataset_dir: str, gap_s: int = 600, min_failures: int = 3) -> DataFrame:
    return sessions.failed_login_bursts(T.authentications(spark, dataset_dir), gap_s, min_failures)


def slow_load_by_user(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return sessions.slow_load_by_user(T.log_lines(spark, dataset_dir))
