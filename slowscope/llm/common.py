"""Helpers shared by the corpus operators: table access, lineage cuts, text keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.session import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
BLANKS = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """A corpus table of a dataset folder."""
    return spark.read.parquet(f"{dataset_dir.rstrip('/')}/{name}.parquet")


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast of a stored table of narrow rows when it has few rows.

    Larger tables keep Spark's own choice, a shuffled join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` (never null) and ``text_key``, which tells apart texts stored under one id."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def carried(docs: DataFrame) -> DataFrame:
    """The columns of ``texts``, and each whole input row as the struct ``row``, safe from name clashes."""
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    return docs.select(row).select("row", F.col("row.doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, UPPER, LOWER)
