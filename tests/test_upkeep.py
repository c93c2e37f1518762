"""Daily rollup and clean-up of copied files, on small made-up log files and tables."""

import datetime as dt
import random
import tempfile

from slowscope.plans import copies, jobs, rollup
from slowscope.sources import dataset
from slowscope.sources import tables as T
from tests.sqlcheck import data_dir
from tests.test_ingest_jobs import  slow


def on(day, *args, **more):
    return slow(*args, **more).replace("2024-03-05", f"2024-03-{day:02d}")


def test_rollup_of_stored_tables_equals_sql(spark, duck001, sf001):
    got = rollup.daily_load(T.slow_queries(spark, sf001)).collect()
    expected = duck001.execute(rollup.DAILY_LOAD_SQL).fetchall()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_rollup_of_rows_with_odd_values(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = jobs.refresh_daily_rollup(spark, data_dir("sf0.001"), root)
    merged = rollup.daily_load(T.slow_queries(spark, root))
    assert got.count() == merged.count() and got.exceptAll(merged).isEmpty()


def covering_by_hand(files):
    """files: {id: set of events}. The file that covers each one, by comparing all of them."""
    covers = lambda g, f: files[g] > files[f] or (files[g] == files[f] and g < f)
    stay = [f for f in files if not any(covers(g, f) for g in files)]
    return {f: min((g for g in stay if covers(g, f)), default=None) for f in files}


def test_covering_files_equals_comparing_all(spark):
    draw = random.Random(5)
    files = {i: frozenset(draw.sample("abcdefg", draw.randint(1, 6))) for i in range(1, 60)}
    files |= {100 + i: frozenset(f"log{n}" for n in range(i + 1)) for i in range(20)}  # states of a growing log
    files |= {200 + i: frozenset(["common", f"own{i}"]) for i in range(20)}
    events = spark.createDataFrame([(f, e) for f, events in files.items() for e in events], "file_id bigint, event string")
    assert {r.file_id: r.covered_by for r in copies.covering_files(events).collect()} == covering_by_hand(files)


def test_files_differ_by_null_and_empty_text(spark):
    row = lambda f, user: (None, 5, user, *[None] * 8, f"/logs/{f}", None, 1, f)
    auths = spark.createDataFrame([row(1, None), row(2, ""), row(3, None), row(3, None)], T.TABLE_SCHEMAS["authentications"])
    events = copies.event_keys({name: auths if name == "authentications" else spark.createDataFrame([], T.TABLE_SCHEMAS[name]) for name in T.EVENT_TABLES})
    assert {r.file_id: r.covered_by for r in copies.covering_files(events).collect()} == {1: None, 2: None, 3: 1}
