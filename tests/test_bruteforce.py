"""Queries without a SQL statement, checked against plain pandas over the same tables."""

import math

import numpy as np
import pandas as pd
import pytest

from slowscope.plans import reports as R
from tests.sqlcheck import data_dir


@pytest.fixture(scope="module")
def pdf():
    d = data_dir("sf0.01")
    return {t: pd.read_parquet(f"{d}/{t}.parquet") for t in ("slow_queries", "authentications", "connections")}


def normalised(slow):
    s = slow.copy()
    for col, default in (("query_hash", "unknown"), ("database", "unknown"), ("collection", "unknown"),
                         ("operation", "unknown"), ("namespace", "unknown.unknown"), ("plan_summary", "None")):
        s[col] = s[col].where(s[col].notna() & (s[col] != ""), default)
    s["group_key"] = s["namespace"] + "::" + s["plan_summary"] + "::" + s["query_hash"]
    return s


def selected_keys(s, n=500):
    g = s.groupby("group_key").agg(total=("duration_ms", "sum"))
    g = g.reset_index().sort_values(["total", "group_key"], ascending=[False, True]).head(n)
    return set(g["group_key"])


def test_last_executions_per_pattern(spark, sf001, pdf):
    s = normalised(pdf["slow_queries"])
    s = s.assign(ts_null=s["ts_epoch"].isna()).sort_values(
        ["group_key", "ts_null", "ts_epoch", "file_id", "line_number"], ascending=[True, True, False, True, True]
    )
    s["recent_rank"] = s.groupby("group_key").cumcount() + 1
    want = s[s["recent_rank"] <= 20][["group_key", "recent_rank", "file_id", "line_number"]]
    got = R.last_executions_per_pattern(spark, sf001).select("group_key", "recent_rank", "file_id", "line_number").toPandas()
    key = ["group_key", "recent_rank"]
    a = want.sort_values(key).reset_index(drop=True)
    b = got.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    assert (a[key].values == b[key].values).all()
    # rows tied on (ts_epoch, file_id, line_number) are exact copies, so either may take a rank
    assert (a[["file_id", "line_number"]].values == b[["file_id", "line_number"]].values).all()


def test_pattern_time_buckets(spark, sf001, pdf):
    s = normalised(pdf["slow_queries"])
    keys = selected_keys(s)
    s = s[s["group_key"].isin(keys) & s["ts_epoch"].notna()].copy()
    s["bucket"] = (s["ts_epoch"] // 3600).astype("int64")
    want = s.groupby(["group_key", "bucket"]).agg(
        execution_count=("duration_ms", "size"), total_duration_ms=("duration_ms", "sum"),
        max_duration_ms=("duration_ms", "max"), bucket_start_epoch=("ts_epoch", "min"), namespace=("namespace", "min"),
    ).reset_index()
    got = R.pattern_time_buckets(spark, sf001).toPandas()
    m = want.merge(got, on=["group_key", "bucket"], suffixes=("", "_got"))
    assert len(m) == len(want) == len(got)
    for c in ("execution_count", "total_duration_ms", "max_duration_ms", "bucket_start_epoch", "namespace"):
        assert (m[c].values == m[c + "_got"].values).all(), c
    first = got.iloc[0]
    assert first["bucket_start"] == pd.Timestamp(int(first["bucket_start_epoch"]), unit="s").strftime("%Y-%m-%dT%H:%M:%S+00:00")


def test_trend_page_stats(spark, sf001, pdf):
    s = normalised(pdf["slow_queries"])
    keys = selected_keys(s)
    sel = s[s["group_key"].isin(keys)]
    got = R.trend_page_stats(spark, sf001).collect()[0]
    assert got["total_executions"] == len(sel)
    assert got["total_duration_ms"] == int(sel["duration_ms"].sum())
    assert got["max_duration_ms"] == int(sel["duration_ms"].max())
    assert got["unique_patterns"] == len(keys)
    assert math.isclose(got["weighted_avg_duration_ms"], sel["duration_ms"].sum() / len(sel))


def test_date_offset_map_and_local_time(spark, sf001, pdf):
    rows = []
    for rank, t in enumerate(("slow_queries", "connections", "authentications")):
        df = pdf[t][["timestamp", "ts_epoch"]].copy()
        df["rank"] = rank
        rows.append(df)
    allt = pd.concat(rows)
    allt = allt[allt["timestamp"].notna() & (allt["timestamp"].str.strip() != "")]
    allt["day"] = allt["timestamp"].str[:10]
    allt["off"] = allt["timestamp"].str.extract(r"([+-]\d{2}:\d{2}|Z)$")[0].fillna("Z")
    first_rank = allt.groupby("day")["rank"].min()
    got = {r["day"]: r["utc_offset"] for r in R.date_offset_map(spark, sf001).collect()}
    assert set(got) == set(first_rank.index)
    for day, rank in first_rank.items():
        options = set(allt[(allt["day"] == day) & (allt["rank"] == rank)]["off"])
        assert got[day] in options

    timed = allt[allt["ts_epoch"].notna() & (allt["ts_epoch"] > 0)]
    minute = timed.sort_values("ts_epoch").iloc[len(timed) // 2]["timestamp"][:16]
    inside = allt[allt["timestamp"].str.startswith(minute) & allt["ts_epoch"].notna()]
    start = R.resolve_local_time(spark, sf001, minute=minute, mode="start").collect()[0]
    end = R.resolve_local_time(spark, sf001, minute=minute, mode="end").collect()[0]
    assert start["ts_epoch"] == inside["ts_epoch"].min() and end["ts_epoch"] == inside["ts_epoch"].max()
    none = R.resolve_local_time(spark, sf001, minute="1999-01-01T00:00", mode="end").collect()[0]
    assert none["ts_epoch"] is None
    later = R.resolve_local_time(spark, sf001, minute="1999-01-01T00:00", mode="start").collect()[0]
    assert later["timestamp"] == timed["timestamp"].min()


def test_approximate_reports(spark, sf001, pdf):
    exact = R.dashboard_kpis(spark, sf001).collect()[0]
    approx = R.approx_dashboard_kpis(spark, sf001).collect()[0]
    assert approx["total_queries"] == exact["total_queries"]
    assert approx["total_authentications"] == exact["total_authentications"]
    for c in ("unique_namespaces", "unique_databases", "unique_patterns", "unique_ips", "unique_users"):
        if exact[c] < 100:
            assert approx[c] == exact[c], c
        else:
            assert abs(approx[c] - exact[c]) <= 0.05 * exact[c], c
    s = normalised(pdf["slow_queries"])
    s = s[s["ts_epoch"].notna() & (s["ts_epoch"] > 0) & pdf["slow_queries"]["database"].notna()
          & ~pdf["slow_queries"]["database"].isin(["admin", "local", "config", "$external", "unknown"])]
    s["pk"] = s["group_key"]
    med = R.approx_pattern_medians(spark, sf001).toPandas()
    for (pk, db, coll), grp in s.groupby(["pk", "database", "collection"]):
        row = med[(med["pattern_key"] == pk) & (med["database"] == db) & (med["collection"] == coll)].iloc[0]
        values = np.sort(grp["duration_ms"].values)
        n = len(values)
        assert row["execution_count"] == n
        tol = max(1, round(0.01 * n))
        lo, hi = max(1, round(n / 2) - tol), min(n, round(n / 2) + tol)
        assert row["approx_median_duration_ms"] in set(values[lo - 1:hi])


def test_collscan_samples(spark, sf001, pdf):
    s = pdf["slow_queries"]
    s = s[(s["ts_epoch"] > 0) & s["database"].notna() & ~s["database"].isin(["admin", "local", "config", "$external", "unknown"])
          & s["plan_summary"].fillna("").str.upper().str.startswith("COLLSCAN")].copy()
    def blank(c):
        return s[c].where(s[c].notna() & (s[c] != ""), "unknown")

    s["ns"] = blank("database") + "." + blank("collection")
    s = s.sort_values(["ns", "ts_epoch", "file_id", "line_number"])
    s["sample_no"] = s.groupby("ns").cumcount() + 1
    want = sorted(map(tuple, s[s["sample_no"] <= 3][["ns", "sample_no", "file_id", "line_number"]].values.tolist()))
    got = sorted(map(tuple, R.collscan_samples(spark, sf001).select("namespace", "sample_no", "file_id", "line_number").toPandas().values.tolist()))
    assert want == got


def test_patterns_with_plans(spark, sf001):
    from slowscope.operators import patterns
    from slowscope.sources import tables as T

    slow = T.slow_queries(spark, sf001)
    got = patterns.patterns_with_plans(slow, per_page=20).collect()
    breakdown = patterns.pattern_plan_breakdown(slow).toPandas()
    assert len(got) == 20
    for r in got:
        b = breakdown[(breakdown.namespace == r["namespace"]) & (breakdown.database == r["database"])
                      & (breakdown.collection == r["collection"]) & (breakdown.query_hash == r["query_hash"])].sort_values("plan_rank")
        assert [(p["plan_summary"], p["executions"]) for p in r["plans"]] == list(zip(b.plan_summary, b.executions))
        assert r["plan_summary"] in set(b.plan_summary)


def test_every_line_goes_to_at_most_one_table(spark, sf001):
    from slowscope.operators import extract as X
    from slowscope.sources import tables as T

    parsed = X.parse_lines(T.log_lines(spark, sf001))
    keys = [
        X.extract_slow_queries(parsed).select("file_name", "line_number"),
        X.extract_connections(parsed).select("file_name", "line_number"),
        X.extract_authentications(parsed).select("file_name", "line_number"),
        X.quarantine_bad_lines(parsed).where("reason <> 'bad_number'").select("file_name", "line_number"),
    ]
    union = keys[0].unionByName(keys[1]).unionByName(keys[2]).unionByName(keys[3])
    assert union.count() == union.distinct().count()
    from slowscope.plans import jobs

    report = jobs.ingest_server_logs(spark, sf001).collect()
    assert sum(r["slow_rows"] for r in report) == keys[0].count()
    assert sum(r["connection_rows"] for r in report) == keys[1].count()
    assert sum(r["auth_rows"] for r in report) == keys[2].count()
