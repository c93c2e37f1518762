"""Search over raw log lines: substring / regex, and multi-condition field search.

Every condition becomes one Catalyst predicate evaluated on executors (the
regex runs in the JVM next to the data); the result is a distributed top-k
in scan order (file_name, line_number).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowscope.functions.logjson import CORRUPT, date_text, envelope, trimmed_line
from slowscope.functions.regex import java_pattern
from slowscope.functions.timeparse import parse_epoch_or_null

SEARCH_LIMIT_MAX = 1000


def _text_match(text: Column, value: str, regex: bool, case_sensitive: bool) -> Column:
    """Match of one keyword against text; an invalid regex never matches."""
    if regex:
        pattern = java_pattern(value)
        if pattern is None:
            return F.lit(False)
        pattern = pattern if case_sensitive else "(?iu)" + pattern
        return F.coalesce(text.rlike(pattern), F.lit(False))
    if case_sensitive:
        return F.coalesce(text.contains(value), F.lit(False))
    return F.coalesce(F.lower(text).contains(value.lower()), F.lit(False))


def candidate_lines(lines: DataFrame, match: Column | None = None) -> DataFrame:
    """Distinct (file_name, line_number) whose trimmed text ``raw`` starts with '{' and satisfies ``match``.

    The text predicate runs before the de-duplicating shuffle, so only matching
    lines are shuffled.
    """
    raw = trimmed_line("line")
    rows = lines.select("file_name", "line_number", raw.alias("raw")).where(F.col("raw").startswith("{"))
    if match is not None:
        rows = rows.where(match)
    return rows.dropDuplicates(["file_name", "line_number"])


def _parsed(df: DataFrame) -> DataFrame:
    env = envelope("raw")
    return df.withColumn("env", env).withColumn(
        "is_object", F.col("env").isNotNull() & F.col(f"env.{CORRUPT}").isNull() & F.col("raw").endswith("}")
    ).withColumn("timestamp", date_text(F.col("env.t"))).withColumn(
        "ts_epoch", parse_epoch_or_null(F.col("timestamp"))
    )


def _bounds(start_ts: int | None, end_ts: int | None, missing_time_passes: bool) -> Column:
    cond = F.lit(True)
    ts = F.col("ts_epoch")
    if start_ts is not None:
        cond = cond & ((ts >= F.lit(int(start_ts))) | (F.lit(missing_time_passes) & ts.isNull()))
    if end_ts is not None:
        cond = cond & ((ts <= F.lit(int(end_ts))) | (F.lit(missing_time_passes) & ts.isNull()))
    return F.coalesce(cond, F.lit(missing_time_passes))


def raw_log_search(
    lines: DataFrame,
    text: str | None = None,
    regex: str | None = None,
    case_sensitive: bool = False,
    limit: int = 100,
    start_ts: int | None = None,
    end_ts: int | None = None,
) -> DataFrame:
    """First matching lines in scan order, parsed into time, message, attributes and context."""
    if regex is None and not text:
        raise ValueError("give text or regex")
    match = _text_match(F.col("raw"), regex if regex is not None else text, regex is not None, case_sensitive)
    found = _parsed(candidate_lines(lines, match)).where(F.col("is_object") & _bounds(start_ts, end_ts, True))
    return (
        found.orderBy("file_name", "line_number")
        .limit(limit)
        .select(
            "file_name", "line_number", "timestamp", "ts_epoch",
            F.col("env.msg").alias("msg"), F.col("env.attr").alias("attr"), F.col("env.ctx").alias("context"),
            F.col("env.s").alias("level"), F.col("env.c").alias("component"), "raw",
        )
    )


@dataclass(frozen=True)
class Condition:
    """One search condition: a keyword on the whole line, or a value at a dotted field path."""

    value: str
    field: str | None = None
    regex: bool = False
    case_sensitive: bool = False
    negate: bool = False


def _field_value(path: str, variant: Column) -> Column:
    """String value at a dotted path of the line; objects, arrays, numbers and flags read as missing.

    ``variant`` is the line parsed once; a line the variant parser rejects
    (duplicate keys) falls back to a path lookup on the text.
    """
    parts = [p for p in path.split(".") if p]
    json_path = "$" + "".join("['" + p.replace("'", "\\'") + "']" for p in parts)
    typed = F.try_variant_get(variant, json_path, "variant")
    from_variant = F.when(F.schema_of_variant(typed) == "STRING", F.try_variant_get(variant, json_path, "string"))
    text = F.get_json_object(F.col("raw"), json_path)
    fallback = F.when(~text.startswith("{") & ~text.startswith("["), text)
    return F.when(variant.isNotNull(), from_variant).otherwise(fallback)


def condition_column(cond: Condition, variant: Column | None = None) -> Column | None:
    if cond.value is None or cond.value == "":
        return None
    target = F.col("raw") if not cond.field else _field_value(cond.field, variant)
    matched = _text_match(target, cond.value, cond.regex, cond.case_sensitive)
    if cond.field:
        matched = F.coalesce(target.isNotNull() & matched, F.lit(False))
    return ~matched if cond.negate else matched


def clamp_limit(limit: int) -> int:
    return max(1, min(int(limit), SEARCH_LIMIT_MAX))


def multi_condition_matches(
    lines: DataFrame, conditions: list[Condition], start_ts: int | None = None, end_ts: int | None = None
) -> DataFrame:
    """All candidate lines that satisfy every condition and the time bounds."""
    def all_hold(variant: Column | None) -> Column:
        pred = F.lit(True)
        for c in conditions:
            col = condition_column(c, variant)
            if col is not None:
                pred = pred & col
        return pred

    if any(c.field for c in conditions):
        # Parse each line once and test every field condition against that parse.
        pred = F.transform(F.array(F.try_parse_json(F.col("raw"))), all_hold).getItem(0)
    else:
        pred = all_hold(None)
    bounded = start_ts is not None or end_ts is not None
    found = _parsed(candidate_lines(lines, pred)).where(F.col("is_object"))
    if bounded:
        found = found.where(F.col("ts_epoch").isNotNull() & _bounds(start_ts, end_ts, False))
    return found


def multi_condition_log_search(
    lines: DataFrame,
    conditions: list[Condition],
    start_ts: int | None = None,
    end_ts: int | None = None,
    limit: int = 100,
) -> DataFrame:
    """First ``limit`` matches in scan order, then ordered by time (lines without time last)."""
    first = (
        multi_condition_matches(lines, conditions, start_ts, end_ts)
        .orderBy("file_name", "line_number")
        .limit(clamp_limit(limit))
    )
    return first.orderBy(F.col("ts_epoch").asc_nulls_last(), "file_name", "line_number").select(
        "file_name", "line_number", "ts_epoch", F.col("raw").alias("raw_line")
    )
