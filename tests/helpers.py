"""Small builders for hand-written test inputs."""

from __future__ import annotations

import datetime as dt

from slowscope.schemas import LOG_LINES

RECEIVED = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def lines_df(spark, rows, file_name="/var/log/db/a.log"):
    """Log lines from a list of raw texts (one file) or (file, line_number, text) triples."""
    data = []
    for i, r in enumerate(rows, start=1):
        if isinstance(r, tuple):
            f, n, text = r
        else:
            f, n, text = file_name, i, r
        data.append((f, n, "host1", RECEIVED, text))
    return spark.createDataFrame(data, LOG_LINES)


def by_key(df, key=("file_name", "line_number")):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}
