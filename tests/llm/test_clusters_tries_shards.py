"""Clusters, prefix tries and shards against brute force, on small made-up rows."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from slowscope.llm import clustering, list_ranking, prefix_trie, sharding

EMPTY = hashlib.sha256(b"").hexdigest()


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    points = [[float(x) for x in rng.normal(size=3)] for _ in range(200)]
    rows = [(i, p) for i, p in enumerate(points)] + [(i, points[0]) for i in range(300, 350)] + [(7, points[8])]
    odd = [(400, None), (401, [1.0, 2.0]), (402, [1.0, None, 2.0]), (403, [float("nan"), 0.0, 0.0]), (404, [float("inf"), 0.0, 0.0]), (405, [1e30, 0.0, 0.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "'clash' as cluster", "1 as distance")
    got = clustering.cluster(df, k=7, rounds=4, dims=3).collect()
    x = np.floor(np.array([p for _, p in rows]) * 256).astype(int)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest(), x[i].tolist()))
    centres = x[order[:7]].copy()
    for turn in range(5):
        d = ((x[:, None] - centres) ** 2).sum(2)
        near = d.argmin(1)
        for c in range(7 if turn < 4 else 0):
            if (near == c).any():
                centres[c] = x[near == c].sum(0) // (near == c).sum()
    digest = lambda c: hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()
    expected = [(i, c, d[at, c], d[near == c, c].sum(), d.min(1).sum(), digest(c)) for at, ((i, _), c) in enumerate(zip(rows, near))]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_clusters_without_vectors_or_ids(spark):
    schema = "vec_id long, embedding array<float>"
    assert clustering.cluster(spark.createDataFrame([(1, None)], schema)).count() == 0
    got = clustering.cluster(spark.createDataFrame([(None, [1.0, 2.0]), (5, [1.0, 2.0])], schema), k=1, dims=2).collect()
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in got) == [("5", 0, 0), ("None", 0, 0)]


@pytest.mark.parametrize("short", [1, 5, 1000])
def test_list_ranks(spark, short):
    order = random.Random(1).sample(range(1000), 60)
    links = list(zip(order, [*order[1:40], None, *order[41:], None]))  # two lists
    got = list_ranking.list_rank(spark.createDataFrame(links, "id long, next long"), short)
    assert {r.id: r["rank"] for r in got.collect()} == {e: (40 if at < 40 else 60) - at for at, e in enumerate(order)}


def brute_trie(rows, silent=()):
    """All nodes by listing every beginning of every conversation."""
    talks = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(v)] for c, v in talks.items()}
    members = defaultdict(list)
    for c in sorted(talks):
        for depth in range(len(talks[c]) + 1):
            members[tuple(talks[c][:depth])].append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children(node), sum(not children(n) for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture
def many_ranges(spark):
    """Small results stay spread over all ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_trie_equals_brute_force(spark, monkeypatch, many_ranges):
    monkeypatch.setattr(prefix_trie, "list_rank", lambda links: list_ranking.list_rank(links, 10))
    rng = random.Random(9)
    # Chat turns are made up for the test: few different ones, so that beginnings are shared.
    rows = [(c, t, rng.choice(["user", "bot"]), rng.choice("ab") * rng.randint(0, 2)) for c in range(40) for t in range(rng.randint(1, 5))]
    rows += [(99, t, "user", "on and on") for t in range(120)]  # one very long conversation
    rows += [(50, None, None, None), (50, 1, "user", None), (50, 1, "user", None), (None, 0, "user", "nobody's")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'clash' as depth", "1 as node").repartition(6)
    silent = spark.createDataFrame([(7,), (200,), (200,), (None,)], "conv_id long")
    got = prefix_trie.prefix_trie(turns, silent).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute_trie(rows, [200]), key=str)


def test_tries_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0
    lone = prefix_trie.prefix_trie(turns, spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert [tuple(r) for r in lone] == [(3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())]


def test_schedule_takes_the_least_loaded_shard():
    assert sharding.schedule([9, 7, 6, 5, 4, 2], 3) == [0, 1, 2, 2, 1, 0]


@pytest.mark.parametrize("pieces", [50_000, 200])
def test_shards_are_even_and_keep_equal_texts_together(spark, pieces):
    rng = random.Random(6)
    docs = [(i, "é" * rng.randint(0, 300)) for i in range(2000)] + [(i, "copy") for i in range(3000, 3700)]
    docs += [(None, "copy"), (4000, None), (7, "repeated id"), (7, "repeated id")]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'clash' as shard", "'clash' as slot").repartition(8)
    got = sharding.assign_shards(df, 5, pieces=pieces, carry=True).collect()
    text = lambda r: r.row.text or ""
    assert sorted(((r.doc_id, r.row.text) for r in got), key=str) == sorted(docs, key=str)
    assert all(r.size == len(text(r).encode()) + 8 and r.text_crc32 == zlib.crc32(text(r).encode()) for r in got)
    frame = pd.DataFrame([(r.shard, r.slot, r.size, text(r)) for r in got], columns=["shard", "slot", "size", "text"])
    assert frame.groupby("text").shard.nunique().max() == 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in frame.groupby("shard").slot)
    sizes = frame.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() < 0.05 * sizes.mean()


def test_written_shards_hold_all_rows_in_order(spark, tmp_path):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(500)], "doc_id long, text string")
    sharding.write_shards(docs, f"{tmp_path}/shards", 4, rows_per_file=40)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(r.row.doc_id for r in back.collect()) == list(range(500))
    first = back.where("shard = 0").orderBy("slot").collect()
    assert [r.slot for r in first] == list(range(len(first))) and [r.row.doc_id for r in first] == sorted(r.row.doc_id for r in first)


def test_no_documents_to_shard(spark):
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
