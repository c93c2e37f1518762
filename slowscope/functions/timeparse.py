"""ISO-8601 log times -> (normalised text in the line's own offset, epoch seconds)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, time, optional fraction (1-6 digits), optional offset (Z, +HH:MM or +HHMM)
ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:?\d{2})?$"


def parse_log_time_parts(raw: Column) -> tuple[Column, Column, Column]:
    """Return (timestamp text, ts_epoch) for a ``t.$date`` value.

    The text keeps the instant in its own offset: 'YYYY-MM-DDTHH:MM:SS',
    '.ffffff' only when the fraction is non-zero, then '+HH:MM' ('Z' reads as
    '+00:00'). Unparsable input gives the raw text and epoch 0.
    """
    s = F.trim(raw)
    ok = s.rlike(ISO_PATTERN)
    day = F.regexp_extract(s, ISO_PATTERN, 1)
    clock = F.regexp_extract(s, ISO_PATTERN, 2)
    frac = F.rpad(F.regexp_extract(s, ISO_PATTERN, 3), 6, "0")
    off_raw = F.regexp_extract(s, ISO_PATTERN, 4)
    off = (
        F.when(off_raw == "", F.lit(""))
        .when(off_raw == "Z", F.lit("+00:00"))
        .when(F.length(off_raw) == 5, F.concat(F.substring(off_raw, 1, 3), F.lit(":"), F.substring(off_raw, 4, 2)))
        .otherwise(off_raw)
    )
    frac_text = F.when(frac == "000000", F.lit("")).otherwise(F.concat(F.lit("."), frac))
    normal = F.concat(day, F.lit("T"), clock, frac_text, off)
    parse_text = F.concat(day, F.lit("T"), clock, F.lit("."), frac, F.when(off == "", F.lit("+00:00")).otherwise(off))
    instant = F.try_to_timestamp(parse_text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    valid = ok & instant.isNotNull()
    text = F.when(valid, normal).otherwise(raw)
    epoch = F.when(valid, F.unix_seconds(instant)).otherwise(F.lit(0).cast("bigint"))
    return text, epoch, F.coalesce(valid, F.lit(False))


def parse_epoch_or_null(raw: Column) -> Column:
    """Whole epoch seconds of an ISO time, null when absent or unparsable."""
    _, epoch, valid = parse_log_time_parts(raw)
    return F.when(valid, epoch)


def with_log_time(df, raw_col: str, text_col: str = "timestamp", epoch_col: str = "ts_epoch"):
    """Add (timestamp text, ts_epoch) for the ISO time in ``raw_col``, each regex evaluated once.

    The pieces are computed as helper columns in one projection and combined
    in the next, so the parse is not repeated for every place a piece is used.
    """
    s = F.trim(F.col(raw_col))
    df = df.select(
        "*",
        s.rlike(ISO_PATTERN).alias("_t_ok"),
        F.substring(s, 1, 10).alias("_t_day"),
        F.substring(s, 12, 8).alias("_t_clock"),
        F.rpad(F.regexp_extract(s, ISO_PATTERN, 3), 6, "0").alias("_t_frac"),
        F.regexp_extract(s, ISO_PATTERN, 4).alias("_t_off_raw"),
    )
    off_raw = F.col("_t_off_raw")
    off = (
        F.when(off_raw == "", F.lit(""))
        .when(off_raw == "Z", F.lit("+00:00"))
        .when(F.length(off_raw) == 5, F.concat(F.substring(off_raw, 1, 3), F.lit(":"), F.substring(off_raw, 4, 2)))
        .otherwise(off_raw)
    )
    df = df.withColumn("_t_off", off)
    parse_text = F.concat(
        F.col("_t_day"), F.lit("T"), F.col("_t_clock"), F.lit("."), F.col("_t_frac"),
        F.when(F.col("_t_off") == "", F.lit("+00:00")).otherwise(F.col("_t_off")),
    )
    # A cast reads this layout many times faster than a date pattern does.
    df = df.withColumn("_t_instant", F.when(F.col("_t_ok"), parse_text.try_cast("timestamp")))
    valid = F.col("_t_instant").isNotNull()
    frac_text = F.when(F.col("_t_frac") == "000000", F.lit("")).otherwise(F.concat(F.lit("."), F.col("_t_frac")))
    text = F.when(valid, F.concat(F.col("_t_day"), F.lit("T"), F.col("_t_clock"), frac_text, F.col("_t_off"))).otherwise(F.col(raw_col))
    epoch = F.when(valid, F.unix_seconds("_t_instant")).otherwise(F.lit(0).cast("bigint"))
    return df.withColumn(text_col, text).withColumn(epoch_col, epoch).drop(
        "_t_ok", "_t_day", "_t_clock", "_t_frac", "_t_off_raw", "_t_off", "_t_instant"
    )
