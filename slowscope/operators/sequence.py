"""Running totals and next rows over ordered rows that no single task holds whole.

A window over one key sends all rows of that key to one task. Here rows are
first sorted over all tasks. Each task then works on its own range, and a table
with at most two rows a range carries totals from one range to the next, so the
busiest key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slowscope.session import stored

MERGE = {
    "sum": lambda here, before: F.coalesce(here, F.lit(0)) + F.coalesce(before, F.lit(0)),
    "bit_xor": lambda here, before: F.coalesce(here, F.lit(0)).bitwiseXOR(F.coalesce(before, F.lit(0))),
    "min": F.least,
    "max": F.greatest,
}


def in_order(rows: DataFrame, *keys: str | Column, keep: list[str] | None = None) -> DataFrame:
    """Store ``rows`` sorted by ``keys`` over all tasks, nulls first.

    Adds ``at``, which grows in that order, and ``part``, the number of the
    range. ``keep`` names the columns that are needed later.
    """
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    return stored(placed.select(*(keep or rows.columns), "at", F.shiftright("at", 33).cast("int").alias("part")), "ordered")


def running(rows: DataFrame, group: list[str], own: bool = True, **totals: tuple[str, str]) -> DataFrame:
    """Add totals over the rows of the same ``group`` up to each row, with or without its ``own`` value.

    ``rows`` come from ``in_order`` with the columns of ``group`` as first keys.
    ``totals`` are written ``name=(kind, column)``, with a kind from ``MERGE``. A null in
    ``group`` is a value like others.
    """
    rows = rows.withColumn("_group", F.struct(F.lit(0).alias("_"), *group))
    fold = {name: getattr(F, kind)(value) for name, (kind, value) in totals.items()}
    here = Window.partitionBy("part", "_group").orderBy("at").rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    earlier = Window.partitionBy("_group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a range can have begun in an earlier one.
    split = rows.groupBy("part").agg(F.min_by("_group", "at").alias("_group")).select("_group").distinct()
    by_part = rows.join(F.broadcast(split), "_group").groupBy("part", "_group").agg(*[f.alias(name) for name, f in fold.items()])
    carried = by_part.select(
        "part", "_group", *[getattr(F, kind)(name).over(earlier).alias(f"_{name}") for name, (kind, _) in totals.items()]
    )
    local = rows.select("*", *[f.over(here).alias(name) for name, f in fold.items()])
    merged = [MERGE[kind](F.col(name), F.col(f"_{name}")).alias(name) for name, (kind, _) in totals.items()]
    return local.join(F.broadcast(carried), ["part", "_group"], "left").select(*[c for c in rows.columns if c != "_group"], *merged)


def with_next(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """Add the struct ``name`` with ``columns`` of the row that follows in the order of ``in_order``; null after the last."""
    value = F.struct(*columns)
    firsts = rows.groupBy("part").agg(F.min_by(value, F.col("at")).alias("first"))
    after = firsts.select("part", F.lead("first").over(Window.orderBy("part")).alias("_after"))  # a row for each range
    here = Window.partitionBy("part").orderBy("at")
    return rows.join(F.broadcast(after), "part").withColumn(name, F.coalesce(F.lead(value).over(here), F.col("_after"))).drop("_after")
