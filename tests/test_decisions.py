"""Behaviour choices on edge cases, each on a few made-up rows."""

import tempfile

from slowscope.functions.filters import plan_class
from slowscope.operators import summary
from slowscope.plans import reports as R
from slowscope.schemas import AUTHENTICATIONS, SLOW_QUERIES


def auth_rows(spark):
    base = ("2024-03-01T00:00:00+00:00", 1709251200)
    rows = [
        (*base, "alice", "admin", "X509", "failure", "c1", "10.0.0.1", 1, None, "bad", "/f", 0, 1, 1),
        (*base, "bob", "admin", "X509", "success", "c2", "10.0.0.2", 1, None, None, "/f", 0, 2, 1),
        (*base, "root", "admin", "X509", "failure", "c3", "10.0.0.3", 1, None, None, "/f", 0, 3, 1),
        (*base, None, "admin", "X509", "failure", "c4", "10.0.0.4", 1, None, None, "/f", 0, 4, 1),
    ]
    return spark.createDataFrame(rows, AUTHENTICATIONS)


def test_other_plan_class_includes_index_scans_with_keys(spark):
    rows = [(p,) for p in ("COLLSCAN", "IXSCAN", "IXSCAN { a: 1 }", "", None, "IDHACK")]
    df = spark.createDataFrame(rows, "plan_summary string")
    got = [r[0] for r in df.where(plan_class("OTHER")).collect()]
    assert got == ["IXSCAN { a: 1 }", "", None, "IDHACK"]
    assert [r[0] for r in df.where(plan_class("ixscan")).collect()] == ["IXSCAN", "IXSCAN { a: 1 }"]


def test_missing_tables_give_empty_results_with_full_schema(spark):
    empty_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    totals = R.workload_totals(spark, empty_dir).collect()
    assert [tuple(r) for r in totals] == [(0, 0, 0, 0, 0)]
    groups = R.workload_top_groups(spark, empty_dir)
    assert groups.count() == 0 and groups.columns[:3] == ["metric", "rank", "database"]
    assert R.auth_summary(spark, empty_dir).count() == 0


def test_pattern_first_seen_is_text_order_and_epoch_order(spark):
    rows = [
        ("2024-03-01T10:00:00+05:30", 1709267400, 5, 1, 1, 0, "H", "shop", "o", "shop.o", "COLLSCAN", "{}", "find", "c", "a", "/f", 0, 1, 1, 1),
        ("2024-03-01T06:00:00+00:00", 1709272800, 9, 1, 1, 0, "H", "shop", "o", "shop.o", "COLLSCAN", "{}", "find", "c", "a", "/f", 0, 2, 1, 1),
    ]
    slow = spark.createDataFrame(rows, SLOW_QUERIES)
    from slowscope.operators import patterns

    analysis = patterns.analyze_slow_query_patterns(slow).collect()[0]
    listing = patterns.slow_query_patterns(slow).collect()[0]
    # the analysis compares timestamp texts; the pattern list orders by epoch
    assert (analysis["first_seen"], analysis["last_seen"]) == ("2024-03-01T06:00:00+00:00", "2024-03-01T10:00:00+05:30")
    assert (listing["first_seen"], listing["last_seen"]) == ("2024-03-01T10:00:00+05:30", "2024-03-01T06:00:00+00:00")
    assert summary.namespace_summary(slow).count() == 1
