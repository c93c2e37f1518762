"""Reports form their groups by numbers and take texts only for the groups they show."""

import re

import pytest

from slowscope.operators import patterns, trends
from slowscope.schemas import AUTHENTICATIONS, SLOW_QUERIES

def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


# Made up for these tests: (epoch, duration, operation, text).
EXECUTIONS = [(30, 5, "find", "b"), (10, 9, "find", "c"), (20, 9, "update", "d"), (10, 1, "find", "z")]


@pytest.fixture(scope="module")
def slow(spark):
    rows = [
        dict(ts_epoch=at, timestamp=f"t{at}-{text}", duration_ms=ms, operation=op, query_text=text, namespace="shop.orders", database="shop", collection="orders", plan_summary="COLLSCAN", query_hash=op)
        for at, ms, op, text in EXECUTIONS
    ]
    return table(spark, SLOW_QUERIES, rows)


@pytest.fixture(scope="module")
def auth(spark):
    # Made-up logins: the newest one lacks an address.
    rows = [
        dict(ts_epoch=10, timestamp="t10", user="ann", result="success", connection_id="conn1", remote_address="10.0.0.1"),
        dict(ts_epoch=20, timestamp="t20", user="ann", result="failure", connection_id="conn2", remote_address=None),
        dict(ts_epoch=20, timestamp="t20", user="ann", result="success", connection_id="conn3", remote_address=None),
        dict(ts_epoch=5, timestamp="t05", user="bob", result="success", connection_id=None, remote_address=None),
    ]
    return table(spark, AUTHENTICATIONS, rows)


def test_pattern_texts_of_a_mixed_group(slow):
    row = patterns.slow_query_patterns(slow, grouping="namespace").first()
    assert (row.operation, row.query_hash, row.plan_summary) == ("MIXED", "MIXED", "COLLSCAN")
    assert (row.first_seen, row.last_seen, row.sample_query, row.execution_count, row.total_groups) == ("t10-c", "t30-b", "d", 4, 1)


def test_trend_texts_by_group(slow):
    found = {r.group_key: (r.operation, r.sample_query, r.execution_count) for r in trends.query_trend_patterns(slow, grouping="query_hash").collect()}
    assert found == {"find": ("find", "c", 3), "update": ("update", "d", 1)}
