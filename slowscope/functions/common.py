"""Small column helpers used across reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for null or the empty string (no trimming)."""
    c = col(c)
    return c.isNull() | (c == "")


def is_blank_trimmed(c: str | Column) -> Column:
    """True for null or text that is empty after trimming white space."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def blank_to(c: str | Column, default: str) -> Column:
    """Replace null or '' by a default label."""
    c = col(c)
    return F.when(is_blank(c), F.lit(default)).otherwise(c)


def single_or(c: str | Column, label: str = "MIXED") -> Column:
    """Aggregate: the group's value when it has only one, else ``label``.

    Inputs are non-null (normalised) columns, so comparing min and max is
    equal to a distinct count of one, and is a cheap partial aggregate.
    """
    c = col(c)
    return F.when(F.min(c) == F.max(c), F.min(c)).otherwise(F.lit(label))


def fingerprints(names: list[str]) -> list[Column]:
    """Aggregates ``low_<name>`` and ``high_<name>``: equal where a group has one value (see ``label_of``)."""
    return [pick(F.xxhash64(c)).alias(f"{end}_{c}") for c in names for end, pick in (("low", F.min), ("high", F.max))]


def label_of(name: str, label: str = "MIXED") -> Column:
    """Like ``single_or``, for ``with_texts`` over groups that have ``fingerprints``."""
    return F.when(F.col(f"_group.low_{name}") == F.col(f"_group.high_{name}"), F.max(name)).otherwise(F.lit(label)).alias(name)


def with_texts(groups: DataFrame, rows: DataFrame, keys: list[str], match: Column, texts: list[Column]) -> DataFrame:
    """Add aggregates over text to a page of groups.

    Tasks sort all their rows to aggregate text, and send a text for every
    group. So ``groups`` are formed and cut to a page by numbers alone, and
    ``texts`` are taken from the few ``rows`` that ``match`` them. Columns of
    the group are ``_group.<name>`` there. Every group needs a matching row.
    """
    wanted = groups.select(*keys, F.struct(*groups.columns).alias("_group"))
    return rows.join(wanted, keys).where(match).groupBy("_group").agg(*texts).select("_group.*", "*").drop("_group")


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def sum_long(c: str | Column) -> Column:
    """Sum as BIGINT, 0 for an empty input."""
    return F.coalesce(F.sum(col(c)).cast("bigint"), F.lit(0).cast("bigint"))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    Each column becomes a scalar subquery: Spark evaluates the aggregate once
    and uses its value as a constant, so no join is planned.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def page_rows(df: DataFrame, order: list[Column], page: int, per_page: int) -> DataFrame:
    """Rows of one page in a total order, as a distributed top-k with offset."""
    page = max(1, int(page))
    per_page = max(1, int(per_page))
    ordered = df.orderBy(*order)
    skip = (page - 1) * per_page
    if skip:
        ordered = ordered.offset(skip)
    return ordered.limit(per_page)


def at_most(df: DataFrame, limit: int | None) -> DataFrame:
    """The first ``limit`` rows, or all of them without a limit."""
    return df if limit is None else df.limit(limit)
