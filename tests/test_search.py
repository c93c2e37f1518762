"""Raw log search on made-up lines."""

from slowscope.operators.search import Condition, multi_condition_log_search, raw_log_search
from tests.helpers import lines_df

L = [
    '{"t":{"$date":"2024-03-05T10:00:00Z"},"s":"I","c":"COMMAND","ctx":"c1","msg":"Slow query","attr":{"ns":"shop.orders","planSummary":"COLLSCAN"}}',
    '{"t":{"$date":"2024-03-04T10:00:00Z"},"s":"W","c":"ACCESS","ctx":"c2","msg":"Auth failed","attr":{"user":"Bob"}}',
    '{"msg":"no time at all","attr":{"ns":"shop.orders"}}',
    'not json but shop.orders',
    '{"t":{"$date":"2024-03-06T10:00:00Z"},"msg":"Slow query","attr":{"ns":"crm.people","planSummary":"IXSCAN"}',
    '  {"t":{"$date":"2024-03-07T10:00:00Z"},"s":"I","msg":"SHOP.ORDERS upper","attr":{"ns":5}}',
]


def test_substring_regex_and_bounds(spark):
    df = lines_df(spark, L)
    hits = [r["line_number"] for r in raw_log_search(df, text="shop.orders").collect()]
    assert hits == [1, 3, 6]
    assert [r["line_number"] for r in raw_log_search(df, text="shop.orders", case_sensitive=True).collect()] == [1, 3]
    assert [r["line_number"] for r in raw_log_search(df, regex=r"shop\.(orders|x)", case_sensitive=True).collect()] == [1, 3]
    assert raw_log_search(df, regex="([bad").count() == 0
    bounded = raw_log_search(df, text="shop.orders", start_ts=1709632800 - 3600, end_ts=1709632800 + 3600).collect()
    assert [r["line_number"] for r in bounded] == [1, 3]
    r1 = raw_log_search(df, text="COLLSCAN").collect()[0]
    assert (r1["ts_epoch"], r1["level"], r1["component"], r1["context"]) == (1709632800, "I", "COMMAND", "c1")
    assert r1["attr"] == '{"ns":"shop.orders","planSummary":"COLLSCAN"}'
    assert raw_log_search(df, text="orders", limit=1).count() == 1


def test_multi_condition(spark):
    df = lines_df(spark, L)
    conds = [Condition(value="shop.orders", field="attr.ns"), Condition(value="ACCESS", field="c", negate=True)]
    assert [r["line_number"] for r in multi_condition_log_search(df, conds).collect()] == [1, 3]
    neg = [Condition(value="COLLSCAN", field="attr.planSummary", negate=True)]
    got = [r["line_number"] for r in multi_condition_log_search(df, neg).collect()]
    assert got == [2, 6, 3]  # ordered by time, lines without time last
    bounded = multi_condition_log_search(df, neg, start_ts=0)
    assert [r["line_number"] for r in bounded.collect()] == [2, 6]
    assert [r["line_number"] for r in multi_condition_log_search(df, [Condition(value="5", field="attr.ns")]).collect()] == []
    assert multi_condition_log_search(df, [Condition(value="(", regex=True, negate=True)]).count() == 4
