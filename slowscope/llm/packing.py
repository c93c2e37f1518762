"""Packing of documents into training sequences of several permitted lengths.

Variable-capacity best fit: pieces are placed longest first into the open bin
that they fill best. If none has room, a new bin is opened in the size that
costs least a token when filled with pieces still unplaced, and at the end every bin
shrinks to the smallest permitted length that holds its contents. Pieces are
dealt evenly over shards of bounded size, whatever their ids, which are packed side by side; with
thousands of pieces in a shard, sharding costs next to no room.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.llm.common import read, stored

LENGTHS = (2048, 4096, 8192, 16384)


def sequence_cost(length: int) -> float:
    """Relative cost of a training step over one sequence: linear layers plus attention."""
    return length * (1 + length / 65536)


class Unplaced:
    """How many pieces of each size are still to be placed."""

    def __init__(self, sizes: list[int]):
        self.count = Counter(sizes)
        self.sizes = sorted(self.count)

    def remove(self, size: int) -> None:
        self.count[size] -= 1
        if not self.count[size]:
            self.sizes.pop(bisect.bisect_left(self.sizes, size))

    def fill(self, room: int) -> int:
        """Tokens that fit into ``room`` when the largest fitting pieces go first."""
        full, at = 0, len(self.sizes)
        while at := bisect.bisect_right(self.sizes, room - full, 0, at):
            at -= 1
            size = self.sizes[at]
            full += size * min(self.count[size], (room - full) // max(1, size))
        return full


def best_fit(sizes: list[int], lengths: tuple[int, ...] = LENGTHS, cost: Callable[[int], float] = sequence_cost) -> tuple[list[tuple[int, int]], list[int]]:
    """Pack ``sizes``: for each piece its (bin, offset), and the length of every bin.

    No size may exceed the largest length. Ties go to the earlier piece and
    the earlier bin.
    """
    lengths = tuple(sorted(lengths))
    places: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    used: list[int] = []
    free: list[tuple[int, int]] = []  # (room, bin), sorted
    unplaced = Unplaced(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        unplaced.remove(size)
        at = bisect.bisect_left(free, (size, -1))
        if at < len(free):
            room, b = free.pop(at)
        else:
            # Room beyond this piece is worth something only as far as other pieces are left to fill it.
            room = min((n for n in lengths if n >= size), key=lambda n: (cost(n) / max(1, size + unplaced.fill(n - size)), n))
            b = len(used)
            used.append(0)
        places[i] = (b, used[b])
        used[b] += size
        if room > size:
            bisect.insort(free, (room - size, b))
    return places, [next(n for n in lengths if n >= u) for u in used]


def pack(docs: DataFrame, size: str, lengths: tuple[int, ...] = LENGTHS, shard_pieces: int = 20_000) -> DataFrame:
    """Pack every row of ``docs (doc_id, <size>)``; a document longer than the largest length is cut into pieces.

    Returns one row per piece: ``bin_id``, ``bin_length``, ``bin_offset``,
    ``doc_id``, ``doc_offset``, ``size``. A null size counts as 0, and such
    rows are packed too, so every input row is found in the result. Each
    repeated row gets its own place.
    """
    top = max(lengths)
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("whole"))
    cuts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("whole") - 1, F.lit(0)), F.lit(top).cast("long"))
    pieces = whole.select("doc_id", "whole", F.explode(cuts).alias("doc_offset")).select(
        "doc_id", "doc_offset", F.least(F.col("whole") - F.col("doc_offset"), F.lit(top)).alias("size")
    )
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    shards = pieces.count() // shard_pieces + 1
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards))).drop("row")

    def pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "doc_offset"], ascending=[False, True, True], kind="stable")
        places, chosen = best_fit(rows["size"].tolist(), lengths)
        base = int(rows["shard"].iloc[0]) << 32
        return pd.DataFrame(
            {
                "bin_id": [base + b for b, _ in places],
                "bin_length": [chosen[b] for b, _ in places],
                "bin_offset": [at for _, at in places],
                "doc_id": rows["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None),
                "doc_offset": rows["doc_offset"].to_numpy(),
                "size": rows["size"].to_numpy(),
            }
        )

    return dealt.groupBy("shard").applyInPandas(pack_shard, "bin_id long, bin_length int, bin_offset int, doc_id long, doc_offset long, size long")


def byte_length(text: str = "text"):
    """Tokens of a byte-level model: the UTF-8 bytes and one end mark."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + 1


def pack_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Training sequences of 2,048 to 16,384 byte-level tokens over all documents."""
    return pack(read(spark, dataset_dir, "documents").select("doc_id", byte_length().alias("tokens")), "tokens")
