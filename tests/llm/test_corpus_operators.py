"""Corpus operators against brute force, on small made-up texts with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from slowscope.llm import components, decontaminate, line_dedup, lm_score, near_duplicates, neighbours, packing, repeats, resample, secrets, tally, toxicity
from slowscope.llm.common import carried, texts

LINE = "a line that several documents share"
ODD = [(None, LINE), (9, None), (8, ""), (7, "x"), (7, "x")]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=60)) for _ in range(12)]
    out = []
    for i in range(60):
        text = base[i % 12].split()
        for _ in range(i % 5):
            text[rng.randrange(len(text))] = rng.choice(words)
        out.append((i + 100, " ".join(text) + "\n" + (LINE.upper() if i % 3 else "own line number %d" % i)))
    return out + ODD


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash"))


def no_rows(spark):
    return frame(spark, []).select("doc_id", "text")


def test_line_dedup(spark, rows):
    docs = texts(frame(spark, rows))
    got = line_dedup.keep_lines(docs, line_dedup.drop_bitmaps(docs)).select("doc_id", "n_dropped", "kept_text").collect()
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None:
                first[key(line)] = min(i, first.get(key(line), i))
    gone = lambda i, line: i is not None and len(key(line)) >= 10 and first[key(line)] < i
    kept = lambda i, text: [line for line in (text or "").split("\n") if not gone(i, line)]
    expected = [(i, (text or "").count("\n") + 1 - len(kept(i, text)), "\n".join(kept(i, text))) for i, text in rows]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_repeated_strings(spark, rows):
    length = 40
    got = repeats.remove_repeats(frame(spark, rows).select("doc_id", "text"), length).select("doc_id", "kept").collect()
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for s in range(len(data) - length + 1):
            if i is not None:
                first[data[s : s + length]] = min((i, s), first.get(data[s : s + length], (i, s)))
    expected = []
    for i, text in rows:
        data = (text or "").encode()
        gone = {p for s in range(len(data) - length + 1) if i is not None and first[data[s : s + length]] < (i, s) for p in range(s, s + length)}
        expected.append((i, bytes(c for p, c in enumerate(data) if p not in gone)))
    assert sorted(((r.doc_id, bytes(r.kept)) for r in got), key=str) == sorted(expected, key=str)


def test_run_index_marks_later_windows():
    rng = random.Random(1)
    for _ in range(100):
        strings = [bytes(rng.choices(b"ab", k=rng.randint(0, 30))) for _ in range(5)]
        places = np.array(rng.sample(range(50), 5)) * 1000
        first = {}
        for s, p in zip(strings, places):
            for i in range(len(s) - 5):
                first[s[i : i + 6]] = min(p + i, first.get(s[i : i + 6], 10**9))
        expected = [[p + i > first[s[i : i + 6]] for i in range(len(s) - 5)] for s, p in zip(strings, places)]
        assert [list(x) for x in repeats.later_windows(strings, places, 6)] == expected


def test_near_duplicates(spark, rows):
    got = near_duplicates.near_duplicates(texts(frame(spark, rows)), width=3, percent=70)
    sets = []
    for i, text in rows:
        w = (text or "").lower().split()
        sets.append((i, {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()))
    group = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if i is not None and j is not None and a and 100 * len(a & b) >= 70 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert sorted(((r.doc_id, r.component_id) for r in got.collect()), key=str) == sorted(((i, group[i]) for i, _ in sets), key=str)
    kept = [r.doc_id for r in near_duplicates.keep_one(carried(frame(spark, rows)), got).select("row.*").collect()]
    assert sorted(kept, key=str) == sorted([*{g for g in group.values() if g not in (None, 8, 9)}, None, 8, 9], key=str)


@pytest.mark.parametrize("part_shingles", [500_000, 20_000])
def test_links_of_near_duplicates_are_all_counted(spark, rows, monkeypatch, part_shingles):
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", part_shingles)  # the smaller one cuts the large group into parts
    base = [f"w{k}" for k in range(60)]
    group = [(1000 + i, " ".join(base[:i] + [f"own{i}"] + base[i + 1 :])) for i in range(50)]
    docs = rows + group + [(2000, group[7][1]), (2001, group[7][1]), (None, group[8][1])]
    got = near_duplicates.near_duplicates(texts(frame(spark, docs)), width=3, percent=85).select("doc_id", "n_links").collect()
    sets = []
    for i, text in docs:
        w = (text or "").lower().split()
        sets.append((i, {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w and i is not None else set()))
    linked = lambda a, b: bool(a and b) and 100 * len(a & b) >= 85 * len(a | b)
    expected = [(i, sum(linked(a, b) for k, (_, b) in enumerate(sets) if k != at)) for at, (i, a) in enumerate(sets)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert max(n for _, n in expected) > 10


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (40, 50), (60, 60)], "a long, b long")
    assert {tuple(r) for r in components.components(edges).collect()} == {(i, 0) for i in range(21)} | {(40, 40), (50, 40)}


def test_decontamination_of_short_and_long_items(spark):
    docs = [(1, "a b"), (2, "x A b c y"), (3, None), (4, "Q"), (5, " ".join(map(str, range(30)))), (6, "nothing here")]
    items = [(10, "a-b"), (11, "q"), (12, ""), (13, None), (14, " ".join(map(str, range(5, 25))))]
    found = decontaminate.contamination(texts(frame(spark, docs)), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found.collect()} == {
        1: (2, 2, ["10"], True), 2: (5, 2, ["10"], True), 3: (0, 0, [], False), 4: (1, 1, ["11"], True), 5: (30, 20, ["14"], True), 6: (2, 0, [], False)
    }


def test_contamination_equals_brute_force(spark):
    rng = random.Random(3)
    draw = lambda n: rng.choices("ab cd Ef gh ij éa".split(), k=n)
    items = [(f"q{i}", " ".join(draw(n))) for i, n in enumerate([2, 3, 5, 6, 6, 9, 14, 0])] + [("none", None), ("q1", "other words of one id")]
    rows = [(i, ", ".join(draw(rng.randint(0, 60)) + (items[i % 8][1].split() if i % 3 else []) + draw(5))) for i in range(40)] + ODD
    split = lambda text: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
    expected = []
    for i, text in rows:
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            wanted = split(passage)
            size = min(6, len(wanted))
            for a in range(len(wanted) - size + 1 if wanted else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == wanted[a : a + size]:
                        hit |= set(range(b, b + size))
                        found.add(item)
        expected.append((i, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = decontaminate.contamination(texts(frame(spark, rows).drop("n_words")), benchmark, window=6)
    got = got.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_documents_without_id_are_searched(spark, tmp_path):
    passage = " ".join(f"p{k}" for k in range(20))
    # The credential is made up for the test.
    docs = [(None, passage), (None, "token=Zk39dkeWq01x9"), (None, "nothing here"), (1, "nothing here")]
    found = decontaminate.contamination(carried(frame(spark, docs)), spark.createDataFrame([(5, passage)], "item_id long, text string"))
    assert sorted((str(r.doc_id), r.text, r.n_hit, r.contaminated) for r in found.collect()) == sorted((str(i), text, 20 * (text == passage), text == passage) for i, text in docs)
    frame(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted((str(r.doc_id), r.n_assign) for r in secrets.scan_secrets(spark, str(tmp_path)).collect()) == [("1", 0), ("None", 0), ("None", 0), ("None", 1)]


def test_packing_places_every_piece_once(spark):
    sizes = [(i, (i * 37) % 95 + 1) for i in range(200)] + [(1000, 250), (None, 5), (1001, None), (1002, 0)]
    packed = packing.pack(spark.createDataFrame(sizes, "doc_id long, n long"), "n", (32, 64, 100)).collect()
    bins = {}
    for r in packed:
        bins.setdefault((r.bin_id, r.bin_length), []).append((r.bin_offset, r.size))
    for (_, length), pieces in bins.items():
        ends = 0
        for at, size in sorted(pieces):
            assert at == ends
            ends += size
        assert ends <= length and not any(ends <= shorter < length for shorter in (32, 64))
    assert sum(r.size for r in packed) == sum(n or 0 for _, n in sizes) and sum(r.doc_id == 1000 for r in packed) == 3


def test_pieces_without_id_are_spread(spark):
    packed = packing.pack(spark.createDataFrame([(None, 30)] * 4000, "doc_id long, n long"), "n", (64, 100), shard_pieces=500)
    counts = [r["count"] for r in packed.groupBy(F.shiftright("bin_id", 32)).count().collect()]
    assert sum(counts) == 4000 and len(counts) == 9 and max(counts) < 700


def test_pieces_over_half_the_smallest_length_share_longer_bins():
    sizes = [1100] * 2000
    places, bins = packing.best_fit(sizes)
    assert len(places) == 2000 and sum(sizes) > 0.9 * sum(bins)
    assert sum(map(packing.sequence_cost, bins)) < 1.25 * sum(sizes)


def test_counts_and_totals_of_any_size():
    counts = np.array([0, 1, 254, 255, 256, 2**32, 2**40 + 3])
    assert tally.unpack_counts(tally.pack_counts(counts)).tolist() == counts.tolist()
    assert tally.unpack_counts(tally.pack_counts(counts[:0])).tolist() == []


def test_totals_pass_32_bits(spark):
    def items(block):
        yield 1, np.array([5, 1 << 63], np.uint64), np.array([2**32 - 1, 3])

    blocks = spark.createDataFrame([(1,), (2,), (3,)], "block long")
    got = tally.tally(blocks, items, 2)
    assert tally.totals_of(got.where("block = 2").toPandas(), 1).tolist() == [3 * (2**32 - 1), 9]
    assert tally.corpus_size(got, 1) == (3 * (2**32 - 1) + 9, 2)


def test_base_scores_equal_brute_force(spark, rows):
    docs = frame(spark, rows).withColumn("held_out", F.coalesce(F.col("doc_id") % 4 == 0, F.lit(False)))
    tokens = lambda text: (text or "").lower().split() + [None]
    train = Counter(t for i, text in rows if i is None or i % 4 for t in tokens(text))
    base = lambda text: sum(math.log10((train[t] + 0.1) / (train.total() + 0.1 * (len(train) + 1))) for t in tokens(text))
    got = [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in lm_score.score_texts(docs, block_chars=2000).collect()]
    expected = [(i, len(tokens(t)), sum(train[w] > 0 for w in tokens(t)), train.total(), round(base(t), 6)) for i, t in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_scores_beat_single_words_on_held_out_text(spark, rows):
    docs = frame(spark, rows).select("doc_id", "text", (F.col("doc_id") % 5 == 0).alias("held_out")).fillna({"held_out": False})
    got = lm_score.score_texts(docs).collect()
    assert len(got) == len(rows) and all(r.score < 0 for r in got)
    unseen = [r for r in got if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_neighbours_of_single_numbers_and_of_nothing(spark):
    schema = "vec_id long, embedding array<double>"
    line = neighbours.usable(spark.createDataFrame([(i, [float(i * i + 1)]) for i in range(9)], schema))
    assert [r.vec_id for r in neighbours.search(line, line.where("vec_id = 5"), k=2).orderBy("rank").collect()] == [4, 6]
    nothing = spark.createDataFrame([], schema)
    assert neighbours.search(nothing, nothing).count() == 0


def test_neighbours_are_exact_on_small_tables(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(150)]
    vectors += [(i, vectors[3][1]) for i in range(200, 230)] + [(300, None), (301, [0.0] * 6), (302, [float("nan")] * 6), (None, [1.0] * 6), (3, vectors[3][1])]
    usable = neighbours.usable(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    got = neighbours.search(usable, usable.where("vec_id in (0, 3, 210)"), k=5, share=1).collect()
    found = {(r.query_id, r["rank"]): r.vec_id for r in got}
    known = {r.vec_id: np.array(r.embedding) for r in usable.collect()}
    for query in (0, 3, 210):
        order = sorted((np.sqrt(((v - known[query]) ** 2).sum()), i) for i, v in known.items() if i != query)
        assert [found[query, k + 1] for k in range(5)] == [i for _, i in order[:5]]


def test_secrets_and_random_strings(spark):
    # All credentials here are made up for the test.
    made_up = [(i, f"with common words and other training text secret={hashlib.sha1(str(i).encode()).hexdigest()}") for i in range(300)]
    docs = [(1000, "é ghp_x9KfQ2mZ7Lr4TbW8vNc3YpH6 and ordinaryidentifiername"), (1001, 'Password = "Zk39dkeWq01x9"'), (1002, "secret: token: abcdefghijklmnop"), (1003, None)]
    found = secrets.find_secrets(texts(frame(spark, made_up + docs))).where("doc_id >= 1000").collect()
    assert {(r.doc_id, r.kind, r.start, r.stop) for r in found} == {(1000, "random", 2, 30), (1001, "assign", 0, 25)}


def test_pattern_spans_equal_brute_force(spark):
    # Made-up keys, put together at random for this test.
    rng = random.Random(8)
    parts = ["password", "API_key", "apikey", "token", '"', "'", " ", " ", "=", ":", ":=", "AKIA", "AKIAQQ7", "QX12ZZ90LLMM", "0123456789abcdef", "beef", "é", "\n", "Zz9/+_.-", "-"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 60)))) for i in range(300)] + ODD
    kinds = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    expected = {(i, kind, m.start(), m.end()) for i, text in rows for kind, (p, g, least) in kinds.items() for m in re.finditer(p, text or "") if len(m[g]) >= least}
    got = secrets.find_secrets(texts(frame(spark, rows).drop("n_words"))).where("kind != 'random'").collect()
    assert {(r.doc_id, r.kind, r.start, r.stop) for r in got} == expected and len(expected) > 100


def test_random_strings_of_few_characters_without_known_secrets(spark):
    # The keys are made up for the test; the first has seven different characters.
    docs = [(i, "plain_words and other ordinary_identifiers of common training text") for i in range(50)]
    docs += [(1000, "A7F3A97C3F71C9AF"), (1001, "x9KfQ2mZ7Lr4TbW8vNc3YpH6"), (1002, "=" * 40), (1003, "X9" * 12), (1004, "ordinary_identifiers_of_text")]
    found = secrets.find_secrets(texts(frame(spark, docs))).collect()
    assert {(r.doc_id, r.kind) for r in found} == {(1000, "random"), (1001, "random")}


def test_toxicity_learns_words_from_noisy_labels(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(80)]
    docs, labels = [], []
    for i in range(600):
        bad = i % 5 == 0
        docs.append((i, " ".join(rng.choices(words, k=30) + (["zzvile", "zzfoul"] if bad else []))))
        labels.append((i, int(bad) if i % 20 != 5 else 0))  # a quarter of the toxic ones are labelled wrongly
    model = toxicity.train(frame(spark, docs), spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = toxicity.score(frame(spark, docs + [(None, None)]), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id is not None and r.doc_id % 5 == 0) for r in scored)
    nothing = toxicity.train(no_rows(spark), spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= nothing.score(None) <= 1


def test_resampling_prefers_the_target(spark):
    docs = [(i, ("good words here " if i % 2 else "poor stuff there ") * 5) for i in range(200)] + [(500, None)]
    made = frame(spark, docs)
    chosen = [r for r in resample.resample(made, made.where("doc_id < 60 and doc_id % 2 = 1"), share=0.4).collect() if r.selected]
    assert len(chosen) == 81 and all(r.doc_id % 2 or r.doc_id == 500 for r in chosen)


def test_importance_is_the_ratio_of_two_models(spark):
    docs = [(1, "a b"), (2, "a c a"), (None, "b"), (None, "c c"), (3, None)]
    got = resample.resample(frame(spark, docs), frame(spark, docs[:1]), buckets=1 << 20).collect()
    grams = lambda text: [*(w := (text or "").split()), *zip(w, w[1:])]
    raw, wanted = Counter(g for _, t in docs for g in grams(t)), Counter(grams("a b"))
    ratio = lambda g: math.log((wanted[g] + 1) / (3 + (1 << 20))) - math.log((raw[g] + 1) / (raw.total() + (1 << 20)))
    assert sorted(round(r.importance, 6) for r in got) == sorted(round(sum(map(ratio, grams(t))), 6) for _, t in docs)
    assert len({r.sample_key - r.importance for r in got}) == 5  # rows without id have noise of their own


def test_empty_tables(spark):
    docs = texts(no_rows(spark))
    assert line_dedup.keep_lines(docs, line_dedup.drop_bitmaps(docs)).count() == 0
    assert repeats.remove_repeats(no_rows(spark)).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert packing.pack(no_rows(spark).withColumn("n", F.lit(1)), "n").count() == 0
    assert lm_score.score_texts(no_rows(spark).withColumn("held_out", F.lit(False))).count() == 0
    assert resample.resample(no_rows(spark), no_rows(spark)).count() == 0
    assert secrets.find_secrets(docs).count() == 0
    assert decontaminate.contamination(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
