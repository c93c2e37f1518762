"""Removal of lines that several documents share.

Lines are compared by key: blanks stripped at both ends, A-Z lower-cased.
Only hashes travel: each line becomes a 128-bit key hash with its document
and position. The hashes are range-partitioned with documents and positions
as secondary sort keys. Each range is streamed in that order, in which a key's
first document comes first; a key that goes on in the next range takes its
first document along, so a very common line is the work of many tasks. The
result is one compressed bitmap per document, not text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.llm.common import BLANKS, ascii_lower, read, texts
from slowscope.operators.sequence import in_order, running


def line_hashes(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """One row per line long enough to count: two key hashes, document, text key, position."""
    lines = docs.where("doc_id is not null").select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    keyed = lines.select("doc_id", "text_key", "pos", F.btrim(ascii_lower(F.col("line")), F.lit(BLANKS)).alias("key"))
    return keyed.where(F.length("key") >= min_chars).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), F.col("key")).alias("h2"), "doc_id", "text_key", "pos"
    )


def drop_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Bitmaps of the lines to drop, for documents that lose any.

    ``docs`` has the columns of ``common.texts``. A line goes if its key is
    also in a document with a smaller id. ``dropped`` maps a word number to 64
    bits: bit ``pos % 64`` of word ``pos / 64`` is set for a dropped line, and
    words without dropped lines are left out. Repeats inside one document stay.
    """
    hashes = in_order(line_hashes(docs, min_chars), "h1", "h2", "doc_id", "pos")
    gone = running(hashes, ["h1", "h2"], first_doc=("min", "doc_id")).where("doc_id > first_doc")
    words = gone.groupBy("doc_id", "text_key", F.expr("pos div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")
    )
    return words.groupBy("doc_id", "text_key").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply drop bitmaps: adds ``n_lines``, ``n_dropped`` and ``kept_text`` to every row of ``docs``."""
    lines = F.split("text", "\n")
    kept = F.filter(
        lines, lambda line, i: F.coalesce(F.try_element_at("dropped", F.floor(i / 64).cast("int")), F.lit(0).cast("bigint")).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), i % 64)) == 0
    )
    n_dropped = F.aggregate(F.map_values("dropped"), F.lit(0).cast("bigint"), lambda n, bits: n + F.bit_count(bits))
    return docs.join(bitmaps, ["doc_id", "text_key"], "left").select(
        *docs.columns,
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0).cast("bigint")).alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
    )


def dedup_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Line counts, dropped lines and the digest of what is left, for every document."""
    docs = texts(read(spark, dataset_dir, "documents"))
    return keep_lines(docs, drop_bitmaps(docs)).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
