"""Regular expressions from users run in the JVM, whatever dialect they were written in."""

import pytest

from slowscope.functions.regex import java_pattern
from slowscope.operators.search import raw_log_search


@pytest.mark.parametrize("pattern", ['"attr":{', '{"t"', "(?P<x>slow)", r"\{\"t\"", "s{1,2}low", r"\p{L}+"])
def test_patterns_find_their_line(spark, pattern):
    line = '{"t":{"$date":"2024-03-01T00:00:00Z"},"msg":"slow","attr":{"ns":"a.b"}}'
    lines = spark.createDataFrame([("mongod.log", 1, line), ("mongod.log", 2, "{}")], "file_name string, line_number int, line string")
    assert [r["line_number"] for r in raw_log_search(lines, regex=pattern).collect()] == [1]


def test_invalid_pattern_is_told(spark):
    assert java_pattern("(open") is None and java_pattern("*") is None
