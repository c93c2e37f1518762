"""Options of the pattern reports and the index advisor, on hand-written executions."""

import pytest

from slowscope.functions.filters import SlowQueryFilter
from slowscope.operators import patterns
from slowscope.plans import reports
from slowscope.sources import tables

ROWS = [  # made up for the test: hash, collection, plan, duration
    ("A1", "orders", "COLLSCAN", 50),
    ("A1", "orders", "IXSCAN { a: 1 }", 300),
    ("B2", "orders", "COLLSCAN", 900),
    ("B2", "users", "COLLSCAN", 100),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("options"))
    rows = [
        ("2024-05-01T10:00:00Z", 1714557600 + i, ms, 10 * (i + 1), 1, 0, h, "shop", c, f"shop.{c}", p, f'{{"find":"{c}","filter":{{"f{i}":1}}}}', "find", 1, i)
        for i, (h, c, p, ms) in enumerate(ROWS)
    ]
    schema = (
        "timestamp string, ts_epoch bigint, duration_ms int, docs_examined int, docs_returned int, keys_examined int, query_hash string, database string, "
        "collection string, namespace string, plan_summary string, query_text string, operation string, file_id bigint, line_number int"
    )
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/slow_queries.parquet")
    return path


def test_pattern_analysis_options(spark, folder):
    slow = tables.slow_queries(spark, folder)
    found = lambda **options: [(r.pattern_key, r.collection, r.execution_count) for r in patterns.analyze_slow_query_patterns(slow, **options).collect()]
    assert found(grouping="query_hash") == [("B2", "mixed", 2), ("A1", "orders", 2)]
    assert found(grouping="namespace", order_by="min_duration_ms") == [("shop.users", "users", 1), ("shop.orders", "orders", 3)]
    assert found(grouping="namespace", limit=1, page=2) == [("shop.users", "users", 1)]
    assert found(grouping="query_hash", threshold_ms=300, plan="IXSCAN") == [("A1", "orders", 1)]


def test_pattern_list_options(spark, folder):
    rows = reports.slow_query_patterns(spark, folder, grouping="query_hash", threshold_ms=100, plan="collscan").collect()
    assert [(r.pattern_key, r.collection, r.execution_count, r.total_groups) for r in rows] == [("B2", "MIXED", 2, 1)]


def test_advisor_filters(spark, folder):
    specs = lambda flt: {r.spec for r in reports.index_suggestions(spark, folder, flt=flt).collect()}
    assert specs(None) == {"f0:1", "f2:1", "f3:1"}
    assert specs(SlowQueryFilter(namespace="shop.users")) == {"f3:1"}
    assert specs(SlowQueryFilter(end_ts=1714557601)) == {"f0:1"}
    summary = reports.index_advisor_summary(spark, folder, flt=SlowQueryFilter(namespace="shop.orders")).first()
    assert tuple(summary) == (2, 2, 20.0)  # 10 and 30 documents in two full scans


def test_workload_ranking_scans_once(spark, folder):
    ranked = reports.workload_top_groups(spark, folder, limit=1)
    assert ranked._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert {(r.metric, r.metric_total) for r in ranked.collect()} == {("docs_examined", 40), ("docs_returned", 2), ("duration", 950), ("keys_examined", 0)}
