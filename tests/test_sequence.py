"""Running totals and next rows over sorted ranges equal those of one long list."""

import random

import pytest
from pyspark.sql import functions as F

from slowscope.operators.sequence import in_order, running, with_next


@pytest.fixture
def many_ranges(spark):
    """Small results stay spread over all ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_totals_and_next_rows_cross_ranges(spark, many_ranges):
    rng = random.Random(3)
    # Most rows share one key, so it spans many ranges.
    rows = [(None if k == 0 else f"k{k}", i, rng.randrange(-50, 50)) for i in range(3000) for k in [rng.choice([0, 1, 1, 1, 1, 2, i])]]
    df = spark.createDataFrame(rows, "key string, i long, v long").repartition(16)
    placed = in_order(df, "key", "i")
    assert placed.select("part").distinct().count() > 1
    got = with_next(running(placed, ["key"], total=("sum", "v"), least=("min", "v"), mixed=("bit_xor", "v")), "after", "key", "i").collect()
    expected, total, least, mixed, before = [], 0, 0, 0, "none"
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    for at, (key, i, v) in enumerate(ordered):
        if key != before:
            total, least, mixed = 0, v, 0
        total, least, mixed, before = total + v, min(least, v), mixed ^ v, key
        expected.append((i, total, least, mixed, ordered[at + 1][:2] if at + 1 < len(ordered) else None))
    assert sorted((r.i, r.total, r.least, r.mixed, r.after and tuple(r.after)) for r in got) == sorted(expected)


def test_no_rows(spark):
    placed = in_order(spark.createDataFrame([], "key string, v long"), "key")
    assert with_next(running(placed, ["key"], total=("sum", "v")), "after", "v").where(F.col("total") > 0).count() == 0
