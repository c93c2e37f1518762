"""Removal of long strings that occur earlier in the corpus, with a run-length index.

A string of ``length`` bytes goes if it also starts earlier: in a document with
a smaller id, or further up in the same one. The corpus is far too large for
one suffix array, so it is dealt out by content first:

1. Every window of ``length`` bytes picks an anchor, the k-gram in it with the
   least hash. Equal windows pick equal anchors, so neighbouring windows with
   one anchor form a segment that only has to meet segments with that anchor.
2. Anchors are counted over the corpus; segments whose anchor is unique hold
   no repeat and stay where they are.
3. Each indexing task gets a range of anchors, stores equal segments once, and
   builds a run-compressed Burrows-Wheeler transform of them with the suffix
   positions sampled at run ends. Match lengths are streamed from those
   samples along the text. Windows matched in full form classes of equal
   strings, of which all but the earliest are marked.
4. Marks return to their documents as byte ranges.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.llm.common import read, stored
from slowscope.llm.tally import NO_ID, bundle, ranges, tally, totals_of, unpack, with_ids, without_marks
from slowscope.llm.wordhash import MIX, pairs

GRAM = 32  # bytes of an anchor
STOP = 0xFF  # never part of UTF-8; ends every text and segment
PIECE = 1 << 15
LOW = np.uint64((1 << 16) - 1)  # room for a position within a piece


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as a big-endian number; zeros follow the end."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the ``GRAM`` bytes from every position on."""
    words = np.r_[words_at(data), np.zeros(GRAM, np.uint64)]
    n = len(data)
    out = words[:n] * MIX
    for k in range(8, GRAM, 8):
        out ^= out >> np.uint64(31)
        out += words[k : k + n]
        out *= MIX
    out ^= out >> np.uint64(32)
    return out


class Segments:
    """The segments of a block: start and number of windows, anchor hash, and a hash of the whole segment."""

    def __init__(self, texts: list[bytes], length: int):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.data = np.frombuffer(bytes([STOP]).join(texts) + bytes([STOP]), np.uint8)
        self.text_start = np.cumsum(sizes + 1) - sizes - 1
        hashes, anchor = choose_anchors(self.data, length - GRAM + 1)
        whole = np.zeros(len(self.data) + 1, np.int64)  # windows inside one text
        np.add.at(whole, self.text_start, (sizes >= length).astype(np.int64))
        np.add.at(whole, self.text_start + np.maximum(sizes - length + 1, 0), -(sizes >= length).astype(np.int64))
        at = np.flatnonzero(np.cumsum(whole)[: len(anchor)])
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (anchor[at[1:]] != anchor[at[:-1]])
        first = np.flatnonzero(new)
        self.start, self.windows = at[first], np.diff(np.r_[first, len(at)])
        least = hashes[anchor[self.start]]
        self.hash = pairs(least, least)  # least hashes are all small; tasks own equal ranges of these
        last = self.start + self.windows + length - 1 - GRAM
        self.content = self.windows.astype(np.uint64)
        for k in range(0, 2 * length - GRAM, GRAM):  # grams that cover the whole segment
            self.content = pairs(self.content, hashes[np.minimum(self.start + k, last)])
        self.text = np.searchsorted(self.text_start, self.start, "right") - 1


def choose_anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all grams, and for every position the one with the least hash among the next ``width``, the leftmost of several.

    Works on pieces that fit into the processor's cache.
    """
    hashes, anchor = np.empty(len(data), np.uint64), np.empty(len(data), np.int64)
    for i in range(0, len(data), PIECE):
        part = gram_hashes(data[i : i + PIECE + width + GRAM])[: PIECE + width]
        hashes[i : i + PIECE] = part[:PIECE]
        least, span = (part & ~LOW) | np.arange(len(part), dtype=np.uint64), 1
        while span < width:
            step = min(span, width - span)
            np.minimum(least[:-step], least[step:], out=least[:-step])
            span += step
        anchor[i : i + PIECE] = (least[:PIECE] & LOW).astype(np.int64) + i
    return hashes, anchor


@dataclass(frozen=True)
class RunIndex:
    """Burrows-Wheeler transform of segments as runs, with the suffixes at run ends.

    ``heads`` are the transform's positions where a run starts, ``letters`` the
    runs' bytes; ``first`` and ``before`` are the text positions of the suffix at
    each head and of its neighbour at the end of the run before. ``order`` holds
    the suffixes in lexicographic order, ``stops`` each position's segment end.
    """

    text: np.ndarray
    stops: np.ndarray
    order: np.ndarray
    heads: np.ndarray
    letters: np.ndarray
    first: np.ndarray
    before: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray) -> RunIndex:
        ends = np.flatnonzero(text == STOP)
        stops = ends[np.searchsorted(ends, np.arange(len(text)))]
        order = suffix_order(text, stops)
        letters = text[order - 1].astype(np.int16)
        letters[order == 0] = STOP
        new = np.ones(len(text), bool)
        new[1:] = (letters[1:] != letters[:-1]) | (letters[1:] == STOP)  # every segment end is a letter of its own
        heads = np.flatnonzero(new)
        return cls(text, stops, order, heads, letters[heads], order[heads], order[np.maximum(heads - 1, 0)])

    def match_lengths(self) -> np.ndarray:
        """For every text position, how far its suffix agrees with the one before it in order.

        Only suffixes at run heads are compared. Inside a run, the letters in
        front agree as well, so the match of the position before is one longer.
        """
        words = np.r_[words_at(self.text), np.zeros(1, np.uint64)]
        x, y = self.first, self.before
        most = np.minimum(self.stops[x] - x, self.stops[y] - y)
        most[0] = 0
        agreed = np.zeros(len(x), np.int64)
        going = np.flatnonzero(most > 0)
        while len(going):
            a, b = x[going] + agreed[going], y[going] + agreed[going]
            differ = words[a] ^ words[b]
            agreed[going] += sum((differ >> np.uint64(shift) == 0).astype(np.int64) for shift in range(0, 64, 8))
            going = going[(differ == 0) & (agreed[going] < most[going])]
        reach = np.zeros(len(self.text), np.int64)
        known = np.zeros(len(self.text), np.int64)
        reach[x], known[x] = np.minimum(agreed, most) + x, x
        last = np.maximum.accumulate(known)
        return reach[last] - np.arange(len(self.text))


def suffix_order(text: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, each up to its segment's end; ends differ by place.

    Groups of equal prefixes are split by doubling, and only groups that still have several members are sorted again.
    """
    n = len(text)
    keys, left = words_at(text), stops - np.arange(n)
    short = left < 8
    keys[short] &= ~np.uint64(0) << (np.uint64(8) * (7 - left[short]).astype(np.uint64))
    at = np.argsort(keys, kind="stable")
    new = np.r_[True, keys[at[1:]] != keys[at[:-1]]]
    new[text[at] == STOP] = True
    group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[at] = group
    active, depth = at, 8
    while True:
        crowded = np.bincount(rank[active], minlength=n)[rank[active]] > 1
        active = active[crowded]
        if not len(active):
            break
        old, then = rank[active], rank[np.minimum(active + depth, stops[active])]
        by = np.argsort(old * (n + 1) + then, kind="stable")
        active, old, then = active[by], old[by], then[by]
        i = np.arange(len(active))
        outer = np.r_[True, old[1:] != old[:-1]]
        inner = outer | np.r_[True, then[1:] != then[:-1]]
        rank[active] = old + np.maximum.accumulate(np.where(inner, i, 0)) - np.maximum.accumulate(np.where(outer, i, 0))
        depth *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


def later_windows(strings: list[bytes], earliest: np.ndarray, length: int) -> list[np.ndarray]:
    """For every string, which of its windows also occur at an earlier place in another one.

    ``earliest`` orders the places of the strings' first bytes.
    """
    text = np.frombuffer(bytes([STOP]).join(strings) + bytes([STOP]), np.uint8)
    index = RunIndex.build(text)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    starts = np.cumsum(sizes + 1) - sizes - 1
    place = np.repeat(earliest - starts, sizes + 1) + np.arange(len(text))
    order = index.order[(index.stops - np.arange(len(text)))[index.order] >= length]
    later = np.zeros(len(text), bool)
    if len(order):
        # A suffix shorter than a window never lies between two that share one.
        classes = np.flatnonzero(np.r_[True, index.match_lengths()[order[1:]] < length])
        least = np.minimum.reduceat(place[order], classes)
        later[order] = place[order] > np.repeat(least, np.diff(np.r_[classes, len(order)]))
    return [later[i : i + max(size - length + 1, 0)] for i, size in zip(starts.tolist(), sizes.tolist())]


def repeated_ranges(docs: DataFrame, length: int = 100) -> tuple[DataFrame, DataFrame]:
    """Blocks of ``docs (doc_id, text)``, and the byte ranges to remove: ``block, text, start, stop`` as packed arrays."""
    blocks = bundle(with_ids(docs).select("doc_id", "text"), block_chars=2_000_000)
    parts = max(1, 2 * blocks.count())  # a suffix order takes a hundred bytes for each of its text

    def items(block: pd.Series):
        yield 1, *np.unique(Segments(unpack(block.text), length).hash, return_counts=True)

    totals = tally(blocks.select("block", "text"), items, parts)

    def send(key, block: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, b in block.iterrows():
            s = Segments(unpack(b.text), length)
            ids = np.asarray(b.doc_id, np.int64)
            anchors = np.unique(s.hash)
            use = np.flatnonzero((totals_of(rows, 1)[np.searchsorted(anchors, s.hash)] > 1) & (ids[s.text] != NO_ID))
            use = use[np.argsort(s.hash[use], kind="stable")]
            raw, at = s.data.tobytes(), ranges(s.hash[use], parts)
            for part, (i, j) in enumerate(zip(at, at[1:])):
                if i < j:
                    mine = use[i:j]
                    content, first, which = np.unique(s.content[mine], return_index=True, return_inverse=True)
                    strings = [raw[a : a + n + length - 1] for a, n in zip(s.start[mine[first]].tolist(), s.windows[mine[first]].tolist())]
                    places = np.stack([which, s.text[mine], ids[s.text[mine]], s.start[mine] - s.text_start[s.text[mine]]]).astype("<i8")
                    out.append((b.block, part, content.astype("<u8").tobytes(), zlib.compress(bytes([STOP]).join(strings), 1), zlib.compress(places.tobytes(), 1)))
        return pd.DataFrame(out, columns=["block", "part", "content", "strings", "places"])

    sent = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(send, "block long, part int, content binary, strings binary, places binary")

    def mark(rows: pd.DataFrame) -> pd.DataFrame:
        known: dict[int, int] = {}
        strings, places, of_row = [], [], []
        for k, (content, packed, where) in enumerate(zip(rows.content, rows.strings, rows.places)):
            number = []
            for key, string in zip(np.frombuffer(content, "<u8").tolist(), zlib.decompress(packed).split(bytes([STOP]))):
                if key not in known:
                    known[key] = len(strings)
                    strings.append(string)
                number.append(known[key])
            mine = np.frombuffer(zlib.decompress(where), "<i8").reshape(4, -1).copy()
            mine[0] = np.array(number)[mine[0]]
            places.append(mine)
            of_row.append(np.full(mine.shape[1], k))
        which, text, doc, start = np.concatenate(places, axis=1)
        row = np.concatenate(of_row)
        place = (np.unique(doc, return_inverse=True)[1] << 36) + start
        earliest = np.full(len(strings), np.iinfo(np.int64).max)
        np.minimum.at(earliest, which, place)
        later = later_windows(strings, earliest, length)
        windows = np.fromiter(map(len, later), np.int64, len(later))
        # Later copies of a segment go whole, the earliest one where its windows occur earlier elsewhere.
        copy = place > earliest[which]
        found = [np.stack([row[copy], text[copy], start[copy], start[copy] + windows[which[copy]] + length - 1])]
        edges = [np.flatnonzero(np.diff(np.r_[False, x, False].astype(np.int8))).reshape(-1, 2) if x.any() else None for x in later]
        for i in np.flatnonzero(~copy).tolist():
            if edges[which[i]] is not None:
                a, b = edges[which[i]].T
                found.append(np.stack([np.full(len(a), row[i]), np.full(len(a), text[i]), start[i] + a, start[i] + b + length - 1]))
        found = np.concatenate(found, axis=1)
        found = found[:, np.argsort(found[0], kind="stable")]
        at = np.searchsorted(found[0], np.arange(len(rows) + 1))
        return pd.DataFrame({"block": rows.block, "ranges": [zlib.compress(found[1:, i:j].astype("<i8").tobytes(), 1) for i, j in zip(at, at[1:])]})

    return blocks, stored(sent.groupBy("part").applyInPandas(mark, "block long, ranges binary"), "repeated-ranges")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every row of ``docs (doc_id, text)`` with ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    Texts are UTF-8 bytes, and a cut may fall inside a character, so ``kept`` is
    binary. Matches never cross texts. A null text is an empty one. Rows
    without id stay whole and count nowhere; of rows that repeat an id, equal
    places are equally early, so they do not remove each other.
    """
    blocks, found = repeated_ranges(docs, length)

    def cut(key, block: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        packed = [np.frombuffer(zlib.decompress(r), "<i8").reshape(3, -1) for r in rows.ranges]
        text, start, stop = np.concatenate(packed or [np.zeros((3, 0), np.int64)], axis=1)
        order = np.lexsort((start, text))
        text, start, stop = text[order], start[order], stop[order]
        for _, b in block.iterrows():
            texts = unpack(b.text)
            at = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
            for doc, raw, i, j in zip(b.doc_id, texts, at, at[1:]):
                spans: list[list[int]] = []
                for a, z in zip(start[i:j].tolist(), stop[i:j].tolist()):
                    if spans and a <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], z)
                    else:
                        spans.append([a, z])
                edges = [0, *(x for span in spans for x in span), len(raw)]
                kept = b"".join(raw[a:z] for a, z in zip(edges[::2], edges[1::2]))
                out.append((doc, len(raw), spans, kept))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "spans", "kept"])

    schema = "doc_id long, n_bytes long, spans array<array<long>>, kept binary"
    return without_marks(blocks.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(cut, schema))


def remove_repeated_strings(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    cut = remove_repeats(read(spark, dataset_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
