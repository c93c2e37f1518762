"""Corpus-wide counts for whole blocks of documents, without gathering them anywhere.

Documents are bundled into blocks. A block sends the hashes of its distinct
items (words, shingles, ...) to the counting tasks, each of which owns a range
of hashes, and gets one total for each back, in the same order. An item
travels once per block, however often it occurs there, so a very frequent one
is no burden, and no table of all items is ever joined or broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowscope.llm.common import stored

NO_ID = -(2**63)
TOTALS = "block long, kind int, part int, totals binary, items long, distinct long"


def unpack(packed: bytes) -> list[bytes]:
    """The texts of a block, as UTF-8."""
    raw = zlib.decompress(packed)
    n = int(np.frombuffer(raw, "<i8", 1)[0])
    ends = 8 * (n + 2) + np.frombuffer(raw, "<i8", n + 1, 8)
    return [raw[i:j] for i, j in zip(ends.tolist(), ends[1:].tolist())]


def with_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``NO_ID`` for a null ``doc_id``, as arrays with nulls would lose digits in pandas."""
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))


def without_marks(rows: DataFrame) -> DataFrame:
    """Undo ``with_ids``."""
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def bundle(docs: DataFrame, block_chars: int = 4_000_000) -> DataFrame:
    """Store ``docs`` as blocks of whole rows with about ``block_chars`` characters of ``text`` each.

    A block has a number and every column of ``docs`` as an array, but for
    ``text``, which is compressed (see ``unpack``); a null text becomes an empty one.
    """

    def blocks(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext

        number, held, size = TaskContext.get().partitionId() << 24, [], 0

        def pack(column):
            texts = pc.fill_null(column.cast(pa.large_binary()), b"")
            ends = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))].astype("<i8")
            data = b"".join(texts.to_pylist())
            return pa.array([zlib.compress(np.array([len(texts)], "<i8").tobytes() + ends.tobytes() + data, 1)], pa.binary())

        def block():
            rows = pa.Table.from_batches(held)
            one = lambda c: pa.concat_arrays(c.chunks)
            columns = [pack(one(c)) if name == "text" else pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), one(c)) for name, c in zip(rows.column_names, rows.columns)]
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *columns], names=["block", *rows.column_names])

        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(batch):
                done = ends[start - 1] if start else 0
                stop = min(int(np.searchsorted(ends, done + block_chars - size)) + 1, len(batch))
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1] - done)
                start = stop
                if size >= block_chars:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    fields = ", ".join(f"`{name}` " + ("binary" if name == "text" else f"array<{kind}>") for name, kind in docs.dtypes)
    return stored(docs.mapInArrow(blocks, f"block long, {fields}"), "text-blocks")


def ranges(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Bounds of the ranges of sorted hashes that each counting task owns."""
    return np.searchsorted(hashes >> np.uint64(40), np.arange(parts + 1, dtype=np.uint64) * np.uint64(1 << 24) // np.uint64(parts))


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts as bytes: one each, but nine from 255 on."""
    large = counts >= 255
    return np.array([len(counts)], "<i8").tobytes() + np.where(large, 255, counts).astype(np.uint8).tobytes() + counts[large].astype("<i8").tobytes()


def unpack_counts(packed: bytes) -> np.ndarray:
    """Undo ``pack_counts``."""
    n = int(np.frombuffer(packed, "<i8", 1)[0])
    counts = np.frombuffer(packed, np.uint8, n, 8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(packed, "<i8", -1, 8 + n)
    return counts


def tally(blocks: DataFrame, items: Callable[[pd.Series], Iterable[tuple[int, np.ndarray, np.ndarray]]], parts: int, key_bytes: dict[int, int] | None = None) -> DataFrame:
    """Totals over all blocks for the items of each.

    ``items(block)`` yields ``(kind, hashes, counts)`` with sorted distinct
    64-bit hashes. Of a hash, the low six bytes travel, or ``key_bytes[kind]``;
    with the counting task they tell items apart, and a rare clash adds two totals.
    Rows hold packed ``totals`` (see ``pack_counts``) for a range of a block's hashes; the sums
    of ``items`` and ``distinct`` by kind are those of all items counted.
    """

    width = lambda kind: (key_bytes or {}).get(kind, 6)

    def send(batches):
        for batch in batches:
            for _, block in batch.iterrows():
                for kind, hashes, counts in items(block):
                    keys = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : width(kind)]
                    at = ranges(hashes, parts)
                    rows = [(block.block, kind, p, keys[i:j].tobytes(), pack_counts(counts[i:j])) for p, (i, j) in enumerate(zip(at, at[1:])) if i < j]
                    yield pd.DataFrame(rows, columns=["block", "kind", "part", "keys", "counts"])

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        size = width(int(rows["kind"].iloc[0]))
        raw = np.frombuffer(b"".join(rows["keys"]), np.uint8).reshape(-1, size)
        keys = np.zeros((len(raw), 8), np.uint8)
        keys[:, :size] = raw
        distinct, place = np.unique(keys.view("<u8").ravel(), return_inverse=True)
        counts = np.concatenate([unpack_counts(c) for c in rows["counts"]])
        # Sums of doubles are exact to 2^53; the upper and lower halves of larger counts are added apart.
        sums = np.bincount(place, counts & 0xFFFFFFFF, len(distinct)).astype(np.int64) + (np.bincount(place, counts >> 32, len(distinct)).astype(np.int64) << 32)
        totals = sums[place]
        ends = np.cumsum(rows["keys"].str.len() // size)
        first = np.arange(len(rows)) == 0
        return rows[["block", "kind", "part"]].assign(
            totals=[pack_counts(totals[i:j]) for i, j in zip(np.r_[0, ends[:-1]], ends)],
            items=np.where(first, int(sums.sum()), 0),
            distinct=np.where(first, int((sums > 0).sum()), 0),
        )

    sent = blocks.mapInPandas(send, "block long, kind int, part int, keys binary, counts binary")
    return stored(sent.groupBy("kind", "part").applyInPandas(total, TOTALS), "totals")


def totals_of(rows: pd.DataFrame, kind: int) -> np.ndarray:
    """A block's totals of one kind, in the order of its sorted hashes."""
    mine = rows[rows["kind"] == kind].sort_values("part")
    return np.concatenate([np.zeros(0, np.int64), *map(unpack_counts, mine["totals"])])


def corpus_size(totals: DataFrame, kind: int) -> tuple[int, int]:
    """Number of items of a kind, and of distinct ones."""
    row = totals.where(F.col("kind") == kind).agg(F.coalesce(F.sum("items"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    return row[0], row[1]
