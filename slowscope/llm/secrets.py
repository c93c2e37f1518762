"""Search for credentials inside texts, by fixed patterns and by how random a string looks.

Three patterns find assignments, access keys and hex strings. Credentials of
other forms are told from ordinary identifiers by two character Markov models,
one of random strings and one of identifiers: the mean log-likelihood ratio of
a string's character pairs. The models learn from a bounded sample: secrets
that the patterns found and Base64 digests of numbers, which cover mixed-case
alphabets and are there without any such secret, against words of the same texts.

Everything runs in SQL expressions. Positions come from the lengths of matches
and of the text between them, so texts are never moved or cut by hand.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowscope.llm.common import read, stored, texts
from slowscope.llm.tally import with_ids, without_marks

#: Name, pattern, group that must be long enough, least length of that group.
PATTERNS = (
    ("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),  # shorter runs fail anyway and are very common
)
STRINGS = r"[A-Za-z0-9+/_=-]{16,}"  # what the Markov models judge
SYMBOLS = 128


def spans(docs: DataFrame, kind: str, pattern: str, group: int = 0, least: int = 1) -> DataFrame:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters.

    Rows ``doc_id, text_key, kind, start, stop, value``, in code points. All
    matches, also the short ones, take up their place in the text.
    """
    found = docs.where(F.col("text").rlike(pattern)).select("doc_id", "text_key", "text").distinct()
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    lengths = F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.length)
    between = F.transform(F.split("text", pattern), F.length)
    each = found.select("doc_id", "text_key", F.posexplode(F.arrays_zip(between.alias("gap"), lengths.alias("size"), values.alias("value"))).alias("i", "m"))
    stop = F.sum(F.col("m.gap") + F.col("m.size")).over(Window.partitionBy("doc_id", "text_key").orderBy("i"))
    placed = each.where("m.size is not null").select("doc_id", "text_key", F.lit(kind).alias("kind"), (stop - F.col("m.size")).alias("start"), stop.alias("stop"), F.col("m.value").alias("value"))
    return placed.where(F.length("value") >= least)


def _pairs(value: Column) -> Column:
    """Numbers of all neighbouring pairs of ASCII characters."""
    code = lambda i: F.ascii(F.substring(value, i, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: code(i) * SYMBOLS + code(i + 1))


def character_ratios(samples: DataFrame, weight: float = 5.0) -> list[float]:
    """Log-likelihood ratio of every character pair, from ``samples (value, random)``.

    Each model gives the chance of a character after the one before it; rare
    predecessors lean, with ``weight``, on how common the character is at all.
    """
    counted = samples.where(F.length("value") > 1).select("random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("random", "pair").count().collect()
    logs = []
    for random in (True, False):
        n = [[0] * SYMBOLS for _ in range(SYMBOLS)]
        for r in counted:
            if r.random == random:
                n[r.pair // SYMBOLS][r.pair % SYMBOLS] = r["count"]
        total = sum(map(sum, n))
        common = [(sum(row[c] for row in n) + 0.5) / (total + 32) for c in range(SYMBOLS)]
        logs.append([math.log((row[c] + weight * common[c]) / (sum(row) + weight)) for row in n for c in range(SYMBOLS)])
    return [round(a - b, 3) for a, b in zip(*logs)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio a character pair: above 0, a string looks random rather than like an identifier."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / (F.length(value) - 1)


def find_secrets(docs: DataFrame, threshold: float = 2.5, sample: int = 5000) -> DataFrame:
    """All spans ``doc_id, text_key, kind, start, stop, value`` in ``docs``, which has the columns of ``common.texts``.

    A string that overlaps a pattern's span is not reported again; others of
    kind ``random`` score above ``threshold``. At most ``sample`` secrets and
    ``sample`` texts train the models. Documents without id are searched too.
    """
    docs = with_ids(docs)
    parts = [spans(docs, *p) for p in PATTERNS]
    known = stored(parts[0].unionByName(parts[1]).unionByName(parts[2]), "pattern-spans")
    strings = stored(spans(docs, "random", STRINGS), "long-strings")
    secrets = known.select("value").distinct().orderBy(F.xxhash64("value"), "value").limit(sample)
    digests = docs.sparkSession.range(sample).select(F.rtrim(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), F.lit("=")).alias("value"))
    chosen = docs.select("doc_id", "text_key").distinct().orderBy(F.xxhash64("doc_id", "text_key"), "doc_id", "text_key").limit(sample)
    words = docs.join(F.broadcast(chosen), ["doc_id", "text_key"], "left_semi").select(F.explode(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z_]{6,}\b"), F.lit(0))).alias("value"))
    ratios = character_ratios(secrets.unionByName(digests).withColumn("random", F.lit(True)).unionByName(words.withColumn("random", F.lit(False))))
    varied = 2 * F.size(F.array_distinct(_pairs(F.col("value")))) >= F.least(F.length("value") - 1, F.lit(32))  # no rulers or runs of zeros
    random = strings.where(varied & (randomness(F.col("value"), ratios) > threshold)).alias("r")
    taken = known.select("doc_id", "text_key", F.col("start").alias("a"), F.col("stop").alias("b"))
    fresh = random.join(taken, (F.col("r.doc_id") == taken.doc_id) & (F.col("r.text_key") == taken.text_key) & (F.col("start") < F.col("b")) & (F.col("a") < F.col("stop")), "left_anti")
    return without_marks(known.unionByName(fresh))


def scan_secrets(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = texts(read(spark, dataset_dir, "documents"))
    order = F.expr("array_position(array('assign', 'access', 'hex', 'random'), kind)")
    place = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "stop").alias("span"))
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    listed = lambda base: F.array_join(F.transform(F.filter(F.sort_array("places"), lambda p: (p["order"] < 4) | F.lit(not base)), lambda p: p["span"]), ",")
    found = with_ids(find_secrets(docs)).groupBy("doc_id", "text_key").agg(*[count(k).alias(f"n_{k}") for k, *_ in PATTERNS], F.collect_list(place).alias("places"))
    spans_of = found.select("doc_id", "text_key", "n_assign", "n_access", "n_hex", listed(True).alias("base"), listed(False).alias("spans"))
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    counted = with_ids(docs.drop("text")).join(spans_of, ["doc_id", "text_key"], "left").select(
        "doc_id", zero("n_assign"), zero("n_access"), zero("n_hex"), F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans")
    )
    return without_marks(counted)
