"""Time lookups across the three event tables: range, day offsets, local minutes.

The three tables are reduced to slim (table_rank, timestamp, ts_epoch)
projections and unioned; every answer is then a global aggregate with
partial aggregation on each task, so nothing but one row per task moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowscope.functions.common import is_blank_trimmed


def event_times(slow: DataFrame, conns: DataFrame, auth: DataFrame) -> DataFrame:
    """(table_rank, timestamp, ts_epoch) of every event, tables ranked slow, connections, auth."""
    parts = [
        df.select(F.lit(rank).alias("table_rank"), "timestamp", "ts_epoch")
        for rank, df in ((1, slow), (2, conns), (3, auth))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def date_range(slow: DataFrame, conns: DataFrame, auth: DataFrame) -> DataFrame:
    """Earliest and latest event time across the three tables."""
    t = event_times(slow, conns, auth).where(F.col("ts_epoch").isNotNull() & (F.col("ts_epoch") > 0))
    order = F.struct("ts_epoch", "timestamp")
    return t.agg(
        F.min("ts_epoch").alias("min_epoch"),
        F.max("ts_epoch").alias("max_epoch"),
        F.min_by("timestamp", order).alias("min_timestamp"),
        F.max_by("timestamp", order).alias("max_timestamp"),
    )


DATE_RANGE_SQL = """
WITH t AS (
  SELECT timestamp, ts_epoch FROM slow_queries UNION ALL
  SELECT timestamp, ts_epoch FROM connections UNION ALL
  SELECT timestamp, ts_epoch FROM authentications
)
SELECT MIN(ts_epoch) AS min_epoch, MAX(ts_epoch) AS max_epoch,
       arg_min(timestamp, (ts_epoch, timestamp)) AS min_timestamp,
       arg_max(timestamp, (ts_epoch, timestamp)) AS max_timestamp
FROM t WHERE ts_epoch IS NOT NULL AND ts_epoch > 0
"""


def date_offset_map(slow: DataFrame, conns: DataFrame, auth: DataFrame) -> DataFrame:
    """Per calendar day: the UTC offset of its timestamps, from the first table that has the day."""
    t = event_times(slow, conns, auth).where(~is_blank_trimmed("timestamp"))
    offset = F.regexp_extract("timestamp", r"([+-][0-9]{2}:[0-9]{2}|Z)$", 1)
    t = t.select(
        F.substring("timestamp", 1, 10).alias("day"),
        "table_rank",
        F.when(offset == "", F.lit("Z")).otherwise(offset).alias("utc_offset"),
    )
    return t.groupBy("day").agg(F.min_by("utc_offset", F.struct("table_rank", "utc_offset")).alias("utc_offset"))


def resolve_local_time(slow: DataFrame, conns: DataFrame, auth: DataFrame, minute: str, mode: str = "start") -> DataFrame:
    """Epoch second of the first (start) or last (end) event logged in a local minute.

    Falls back to the nearest timestamp text after (start) or before (end)
    the minute among rows with a positive epoch; one row of nulls if none.
    """
    mode = "end" if str(mode).lower() == "end" else "start"
    t = event_times(slow, conns, auth)
    ts, ep = F.col("timestamp"), F.col("ts_epoch")
    in_minute = ts.startswith(minute) & ep.isNotNull()
    pick = F.struct(ep.alias("ts_epoch"), ts.alias("timestamp"))
    if mode == "start":
        exact = F.min_by(F.when(in_minute, pick), F.when(in_minute, F.struct(ep, ts)))
        near_cond = (ep > 0) & (ts >= F.lit(minute))
        near = F.min_by(F.when(near_cond, pick), F.when(near_cond, F.struct(ts, ep)))
    else:
        exact = F.max_by(F.when(in_minute, pick), F.when(in_minute, F.struct(ep, ts)))
        near_cond = (ep > 0) & (ts <= F.lit(minute + ":59.999999"))
        near = F.max_by(F.when(near_cond, pick), F.when(near_cond, F.struct(ts, ep)))
    chosen = t.agg(F.coalesce(exact, near).alias("c"))
    return chosen.select(
        F.lit(minute).alias("minute"),
        F.lit(mode).alias("mode"),
        F.col("c.ts_epoch").alias("ts_epoch"),
        F.col("c.timestamp").alias("timestamp"),
    )


RESOLVE_FIRST_MINUTE_SQL = """
WITH t AS (
  SELECT timestamp, ts_epoch FROM slow_queries UNION ALL
  SELECT timestamp, ts_epoch FROM connections UNION ALL
  SELECT timestamp, ts_epoch FROM authentications
),
m AS (SELECT substr(timestamp, 1, 16) AS minute FROM slow_queries WHERE ts_epoch > 0 ORDER BY ts_epoch, timestamp LIMIT 1),
c AS (SELECT * FROM t WHERE starts_with(timestamp, (SELECT minute FROM m)) AND ts_epoch IS NOT NULL)
SELECT (SELECT minute FROM m) AS minute, 'start' AS mode,
       arg_min(ts_epoch, (ts_epoch, timestamp)) AS ts_epoch, arg_min(timestamp, (ts_epoch, timestamp)) AS timestamp
FROM c
"""
