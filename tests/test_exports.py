"""Exports write their rows and a metadata record that describes them."""

import json
import os
import tempfile

from slowscope.functions.filters import SlowQueryFilter
from slowscope.plans import reports as R


def read_meta(spark, out):
    rows = spark.read.json(os.path.join(out, "meta")).collect()
    assert len(rows) == 1
    return rows[0]


def test_slow_query_export_metadata(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export")
    flt = SlowQueryFilter(database="shop")
    rows = R.export_slow_queries(spark, sf001, flt=flt, limit=100, out_dir=out)
    assert rows.count() == 100
    meta = read_meta(spark, out)
    total = R.T.slow_queries(spark, sf001).where("database = 'shop'").count()
    assert (meta["returned"], meta["total_matched"], meta["truncated"]) == (100, total, total > 100)
    assert json.loads(meta["filters"])["filters"]["database"] == "shop"
    assert {r["total_matched"] for r in rows.collect()} == {total}
    # the rows on storage are what the function returned
    assert spark.read.json(os.path.join(out, "rows")).count() == 100


def test_log_search_export_clamps_and_flags(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export")
    rows = R.export_log_search(spark, sf001, out_dir=out)
    meta = read_meta(spark, out)
    params = json.loads(meta["filters"])
    assert (params["requested_limit"], params["limit"]) == (5000, 1000)
    assert meta["returned"] == rows.count() <= 1000
    assert meta["truncated"] == (meta["total_matched"] > 1000)


def test_pattern_analysis_export_is_nested_and_rounded(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export")
    rows = R.export_pattern_analysis(spark, sf001, out_dir=out).collect()
    assert len(rows) == 100
    for r in rows[:10]:
        stats = r["performance_stats"]
        assert stats["total_count"] >= 1
        assert round(stats["avg_duration"], 2) == stats["avg_duration"]
        assert round(r["efficiency_metrics"]["complexity_score"], 2) == r["efficiency_metrics"]["complexity_score"]
