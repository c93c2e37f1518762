"""Dealing of documents to shards of nearly equal size, with equal texts kept together.

Longest processing time first: groups of equal texts are taken by falling size
and each goes to the shard that holds least, found on a heap. Groups too small to
matter alone are first bundled by a hash of their text, so the heap never sees
more than a fixed number of pieces, however many documents there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.llm.common import carried, read, stored
from slowscope.operators.sequence import in_order, running

PIECES = 50_000  # a group with a smaller part of all bytes than one in this number is bundled


def schedule(sizes: Iterable[int], shards: int) -> list[int]:
    """Shard of each of ``sizes``, which are sorted from large to small; ties go to the smaller shard."""
    loads, out = [(0, shard) for shard in range(shards)], []
    for size in sizes:
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        out.append(shard)
    return out


def assign_shards(docs: DataFrame, shards: int = 24, row_bytes: int = 8, pieces: int = PIECES, carry: bool = False) -> DataFrame:
    """A shard and a slot in it for every row of ``docs (doc_id, text)``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and ``row_bytes``), ``text_crc32``,
    ``shard`` and ``slot``, which counts from 0 in the order of ids, nulls first; with
    ``carry`` also the whole input ``row``. A null text counts as an empty one. Rows with equal texts share a shard, also if
    that makes it larger than the others. Without such a large group, sizes of
    shards differ by less than about ``1 / pieces`` of all bytes, or by one document.
    """
    spark = docs.sparkSession
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + row_bytes).cast("long").alias("size")
    rows = carried(docs).select("doc_id", size, F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.col("text_key").alias("key"), *(["row"] if carry else []))
    rows = stored(rows, "sized-documents")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")), "text-groups")
    least = (groups.agg(F.sum("size")).first()[0] or 0) / pieces
    bundle = F.pmod(F.xxhash64("key"), F.lit(pieces)).alias("key")
    single = groups.where(F.col("size") >= least).select("key", "size", F.lit(True).alias("single"))
    bundled = groups.where(F.col("size") < least).groupBy(bundle).agg(F.sum("size").alias("size")).withColumn("single", F.lit(False))
    # At most ``pieces`` groups can reach that size, and there are no more bundles.
    units = single.unionByName(bundled).toPandas().sort_values(["size", "single", "key"], ascending=[False, True, True])
    units["shard"] = schedule(units["size"].tolist(), shards)
    dealt = lambda alone, key, shard: F.broadcast(spark.createDataFrame(pd.DataFrame(units[units.single == alone][["key", "shard"]].to_numpy("int64"), columns=[key, shard]), f"{key} long, {shard} int"))
    placed = rows.join(dealt(True, "key", "own"), "key", "left").withColumn("bundle", bundle).join(dealt(False, "bundle", "shared"), "bundle", "left")
    placed = placed.withColumn("shard", F.coalesce("own", "shared")).withColumn("one", F.lit(1).cast("long")).select(*rows.columns, "shard", "one")
    counted = running(in_order(placed, "shard", "doc_id", "text_crc32"), ["shard"], slot=("sum", "one"))
    return counted.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"), *(["row"] if carry else []))


def write_shards(docs: DataFrame, folder: str, shards: int = 24, rows_per_file: int = 1_000_000) -> None:
    """Write every row of ``docs`` with its ``slot`` to ``<folder>/shard=<n>``, in files of up to ``rows_per_file`` rows in order."""
    placed = assign_shards(docs, shards, carry=True).select("shard", "slot", "row")
    file = F.expr(f"slot div {rows_per_file}")
    placed.repartition("shard", file).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def shard_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size."""
    placed = assign_shards(read(spark, dataset_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
