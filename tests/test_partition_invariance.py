"""Results do not depend on the number of shuffle partitions."""

import pytest

from slowscope.operators import extract as X
from slowscope.plans import reports as R
from slowscope.sources import tables as T


@pytest.mark.parametrize("name", ["namespace_summary", "analyze_slow_query_patterns", "last_executions_per_pattern", "index_suggestions", "access_top_users"])
def test_reports_do_not_depend_on_shuffle_partitions(spark, sf001, name):
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted(map(repr, getattr(R, name)(spark, sf001).collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_extraction_does_not_depend_on_shuffle_partitions(spark, sf001):
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            parsed = X.parse_lines(T.log_lines(spark, sf001))
            rows = X.extract_slow_queries(parsed).select("file_name", "line_number", "query_hash", "timestamp")
            results.append(sorted(map(tuple, rows.collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
