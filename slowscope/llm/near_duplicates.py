"""Groups of documents whose sets of word shingles have a high Jaccard similarity.

An exact join with adaptive multi-match prefixes. The shingles of a document
are ordered from rare to frequent over the whole corpus. Two similar documents
must share a shingle within short prefixes of that order; prefixes longer by
``l - 1`` must share ``l`` of them. Each document takes the ``l`` for which the
estimated cost of reading its postings and checking its candidates is least.

Groups of copies are never expanded into all their pairs:

* equal sets are one node;
* shingles found in one node only come first in the order, and a document
  with too many of them is out before any join;
* every node is first compared with the cleanest copy in its postings, which
  joins nearly all of a group, and the exhaustive join then only pairs nodes
  that are still in different groups;
* that join also compares parity bits: every shingle flips one bit of its set's
  signature, so two sets differ in at least as many shingles as bits.

Similar sets always end up in one group. Links are therefore counted group by
group: large groups are cut into parts, each pair of parts is compared in one
task by a matrix product, and only counts leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowscope.llm.common import read, stored, texts
from slowscope.llm.components import components
from slowscope.llm.tally import bundle, tally, totals_of, unpack, with_ids, without_marks
from slowscope.llm.wordhash import MIX, hashed_words, pairs

MATCHES = 4  # most shared prefix shingles that may be asked for
PARITY_WORDS = 16  # of 64 bits each
CHECK_COST = 20  # of comparing two sets, in postings read
PART_SHINGLES = 500_000  # of a group's part, which is compared with another at once
SET_COST = 1000  # of handling a set, in shingles


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ordered by text and hash, and how many each text has.

    A text with fewer than ``width`` words has one shingle, all its words.
    """
    words, n = hashed_words(texts)
    starts = np.cumsum(n) - n
    row = np.repeat(np.arange(len(n)), n)
    whole = np.minimum(n, width)  # words in each text's shingles
    first = np.arange(len(words)) - starts[row] <= (n - whole)[row]
    at, row = np.flatnonzero(first), row[first]
    hashes = whole[row].astype(np.uint64) * MIX
    for k in range(width):
        inside = k < whole[row]
        hashes[inside] = pairs(hashes[inside], words[at[inside] + k])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])][: len(row)]
    return hashes[new], np.bincount(row[new], minlength=len(n))


def set_keys(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every set."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    keys = np.zeros(len(sizes), np.uint64)
    np.add.at(keys, row, pairs(hashes, hashes >> np.uint64(7)))
    return pairs(keys, sizes.astype(np.uint64))


def least_overlap(size, percent: int):
    """Shingles that a set must share with any similar one."""
    return (percent * size + 99) // 100


def choose_prefix(frequencies: np.ndarray, unique: int, size: int, percent: int) -> tuple[int, int]:
    """Number of shared shingles to index, and how many of them must match.

    ``frequencies`` are those of the shingles that other nodes have too, in
    ascending order; the ``unique`` ones before them fill up the prefix first.
    """
    need = least_overlap(size, percent)
    best = None
    for matches in range(1, min(MATCHES, need) + 1):
        taken = size - need + matches - unique
        postings = float(frequencies[: max(taken, 0)].sum())
        cost = postings * (1 + CHECK_COST / matches)
        if best is None or cost < best[0]:
            best = cost, taken, matches
    return best[1], best[2]


def candidate_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per row of ``docs (doc_id, text_key, text)``: ``doc_id, text_key, node, size``, and for possible partners their set and prefix.

    ``shared`` counts the shingles that other nodes have too. ``shingles`` holds
    the packed set, ``prefix`` the shingles to join on, ``matches`` how many.
    """

    def items(block: pd.Series):
        hashes, sizes = shingle_sets(unpack(block.text), width)
        yield 1, *np.unique(hashes, return_counts=True)
        yield 2, *np.unique(set_keys(hashes, sizes)[sizes > 0], return_counts=True)

    def select(key, blocks: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, block in blocks.iterrows():
            hashes, sizes = shingle_sets(unpack(block.text), width)
            keys = set_keys(hashes, sizes)
            seen = totals_of(rows, 1)[np.searchsorted(np.unique(hashes), hashes)]
            known = np.unique(keys[sizes > 0])
            copies = np.zeros(len(sizes), np.int64)
            copies[sizes > 0] = totals_of(rows, 2)[np.searchsorted(known, keys[sizes > 0])]
            ends = np.cumsum(sizes)
            for i, (size, end) in enumerate(zip(sizes.tolist(), ends.tolist())):
                row = [int(block.doc_id[i]), int(block.text_key[i]), int(keys[i].astype(np.int64)), size]
                counts, mine = seen[end - size : end], hashes[end - size : end]
                common = counts > copies[i]
                shared = int(common.sum())
                if size and shared >= least_overlap(size, percent):
                    order = np.lexsort((mine[common], counts[common]))
                    taken, matches = choose_prefix(counts[common][order], size - shared, size, percent)
                    flips = np.bincount((mine >> np.uint64(20)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) & 1
                    parity = np.packbits(flips.astype(np.uint8)).view(np.int64)
                    row += [shared, mine.astype("<u8").tobytes(), mine[common][order][: max(taken, 0)].astype(np.int64), matches, parity]
                else:
                    row += [shared, None, None, None, None]
                out.append(row)
        return pd.DataFrame(out, columns=["doc_id", "text_key", "node", "size", "shared", "shingles", "prefix", "matches", "parity"]).astype({"matches": "Int32"})

    blocks = bundle(with_ids(docs).select("doc_id", "text_key", "text"))
    totals = tally(blocks.select("block", "text"), items, max(1, blocks.count()), key_bytes={1: 4, 2: 8})  # a clash only makes a shingle look more frequent
    schema = "doc_id long, text_key long, node long, size int, shared int, shingles binary, prefix array<long>, matches int, parity array<long>"
    return stored(without_marks(blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(select, schema)), "shingle-sets")


def similar(pairs_of_nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough."""

    def check(batches):
        for batch in batches:
            links = []
            for left, right in zip(batch.left, batch.right):
                x, y = np.frombuffer(left, "<u8"), np.frombuffer(right, "<u8")
                both = len(np.intersect1d(x, y, assume_unique=True))
                links.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch[["a", "b"]][np.array(links, bool)]

    of = lambda end, name: sets.select(F.col("node").alias(end), F.col("shingles").alias(name))
    return stored(pairs_of_nodes.join(of("a", "left"), "a").join(of("b", "right"), "b").mapInPandas(check, "a long, b long"), "links")


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements every two of ``sets`` share; those of a set with itself are not all counted."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = n > 1
    row, place = row[common[place]], (np.cumsum(common) - 1)[place[common[place]]]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)  # exact up to 2**24
    for start in range(0, int(common.sum()), columns):
        i, j = np.searchsorted(place, (start, start + columns))
        has = np.zeros((len(sets), min(columns, int(common.sum()) - start)), np.float32)
        has[row[i:j], place[i:j] - start] = 1
        shared += has @ has.T
    return shared


def count_partners(named: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``node, partners``: how many documents have a similar, but not equal, set.

    ``named (node, component, copies)`` tells each node's group and its number of documents.
    """
    weight = F.col("size") + SET_COST
    members = named.select("node", "component", "copies").join(nodes.select("node", "size"), "node")
    groups = stored(members.groupBy("component").agg(F.count("*").alias("n"), F.sum(weight).alias("weight")).where("n > 1"), "linked-groups")
    parts = F.ceil(F.col("weight") / PART_SHINGLES)
    buckets = 16 * (groups.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0] // PART_SHINGLES + 1)
    placed = members.drop("size").join(groups.select("component", parts.alias("parts")), "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    met = placed.join(nodes.select("node", "shingles"), "node").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    ends = met.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    bucket = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(buckets))).otherwise(F.xxhash64("component", "low", "high"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, low, high), cell in rows.groupby(["component", "low", "high"]):
            sets = [np.frombuffer(s, "<u8") for s in cell.shingles]
            sizes, part = np.array([len(s) for s in sets]), cell.part.to_numpy()
            shared = shared_counts(sets).astype(np.int64)
            linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
            np.fill_diagonal(linked, False)
            if low != high:
                linked &= part[:, None] != part  # a part meets itself in another task
            out.append(pd.DataFrame({"node": cell.node, "partners": linked @ cell.copies.to_numpy()}))
        return pd.concat(out)

    columns = ["component", "low", "high", "part", "node", "copies", "shingles"]
    counted = ends.select(bucket.alias("bucket"), *columns).groupBy("bucket").applyInPandas(count, "node long, partners long")
    return counted.groupBy("node").agg(F.sum("partners").alias("partners"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group all rows of ``docs``: ``doc_id, text_key, n_shingles, group_key, component_id, n_links``.

    ``docs`` has the columns of ``common.texts``. Documents are linked when they share at least ``percent`` % of their joint
    shingles of ``width`` words; ``component_id`` is the least id that can be
    reached over links. Rows without words or without id are alone. ``n_links``
    counts all other documents that a document is linked to, exact copies too.
    """
    rows = candidate_sets(docs, width, percent)
    nodes = stored(rows.where("prefix is not null").dropDuplicates(["node"]).drop("doc_id", "text_key"), "nodes")
    postings = stored(nodes.select("node", "size", "shared", "matches", F.explode("prefix").alias("shingle")), "postings")

    # Near copies of one text resemble its cleanest copy more than each other.
    own = F.col("size") - F.col("shared")
    cleanest = postings.groupBy("shingle").agg(F.min(F.struct((own / F.col("size")).alias("own"), "node")).alias("best"), F.count("*").alias("n")).where("n > 1")
    votes = postings.join(cleanest, "shingle").where("node != best.node").groupBy("node", F.col("best.node").alias("other")).count()
    order = Window.partitionBy("node").orderBy(F.desc("count"), "other")
    chosen = votes.withColumn("choice", F.row_number().over(order)).where("choice <= 2")
    first_links = similar(chosen.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct(), nodes, percent)
    groups = components(first_links)

    # What is left: pairs across groups. The largest group of a posting list never meets itself.
    placed = postings.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    lists = placed.groupBy("shingle", "group").count().groupBy("shingle").agg(F.max(F.struct("count", "group")).alias("top"), F.count("*").alias("groups")).where("groups > 1")
    open_lists = stored(placed.join(lists.select("shingle", F.col("top.group").alias("top")), "shingle").withColumn("minor", F.col("group") != F.col("top")).drop("top").join(nodes.select("node", "parity"), "node"), "open-postings")
    x, y = open_lists.where("minor").alias("x"), open_lists.alias("y")
    joint = F.ceil((F.col("x.size") + F.col("y.size")) * percent / F.lit(100 + percent) - 1e-9)  # shingles that a similar pair shares
    apart = sum((F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    fits = (
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.group") != F.col("y.group"))
        & (~F.col("y.minor") | (F.col("x.node") < F.col("y.node")))
        & (F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent)
        & (F.least("x.shared", "y.shared") >= joint)
        & (apart <= F.col("x.size") + F.col("y.size") - 2 * joint)
    )
    met = x.join(y, fits).groupBy(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    candidates = met.agg(F.count("*").alias("n"), F.min(F.least("x.matches", "y.matches")).alias("need")).where("n >= need").select("a", "b")
    links = stored(first_links.unionByName(similar(candidates, nodes, percent)), "links")

    used = rows.where("size > 0 and doc_id is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    named = stored(used.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node")), "named-nodes")
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    n_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
    of_node = named.join(least, "component").join(count_partners(named, nodes, percent), "node", "left").select("node", "component", "component_id", n_links.alias("n_links"))
    alone = (F.col("size") == 0) | F.col("doc_id").isNull()
    return rows.select("doc_id", "text_key", "node", "size").join(of_node, "node", "left").select(
        "doc_id",
        "text_key",
        F.col("size").cast("long").alias("n_shingles"),
        F.when(~alone, F.col("component")).alias("group_key"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, F.lit(0).cast("long")).otherwise(F.col("n_links")).alias("n_links"),
    )


def keep_one(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` (from ``common.carried``) with one row of each group, that of the least id. Rows without a group stay."""
    kept = groups.where("group_key is not null").groupBy("group_key").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    first = kept.select("first.*").withColumn("kept", F.lit(True))
    gone = groups.where("group_key is not null").select("doc_id", "text_key").distinct().join(first, ["doc_id", "text_key"], "left")
    joined = docs.join(gone.withColumn("grouped", F.lit(True)), ["doc_id", "text_key"], "left")
    again = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy(F.lit(0)))
    return joined.withColumn("again", again).where("grouped is null or (kept and again = 1)").select(*docs.columns)


def group_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(texts(read(spark, dataset_dir, "documents")), width=4, percent=85).select("doc_id", "n_shingles", "component_id", "n_links")
