"""Search for benchmark passages inside documents.

A document is contaminated when enough of its words lie inside copied
windows of a benchmark item. The search is a prefix-filtered set join over
shingles of three words:

1. documents keep only the shingles that some item has (the "seeds");
2. every window must contain all of its shingles, so its rarest one is the
   only prefix token that has to be joined to find all candidates;
3. a candidate fixes where the item would start in the document; positional
   and length bounds drop windows that would not fit;
4. unbroken runs of seeds along that alignment, as long as a window, are
   exact copies.

Texts never travel: after the first scan only seeds do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowscope.llm.common import LOWER, UPPER, broadcast_if_small, read, stored, texts
from slowscope.llm.tally import with_ids, without_marks

SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
SHINGLE = 3


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, ASCII digits and non-ASCII characters."""
    spaced = F.translate(text, UPPER + SEPARATORS, LOWER + " " * len(SEPARATORS))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def _shingles(n: int) -> Column:
    """Hashes of all runs of ``n`` words of the column ``words``, by position."""
    at = lambda i: F.xxhash64(F.lit(n), *[F.get("words", i + k) for k in range(n)])
    return F.when(F.size("words") >= n, F.transform(F.sequence(F.lit(0), F.size("words") - n), at))


def item_shingles(items: DataFrame, window: int) -> DataFrame:
    """One row per shingle of every distinct item: id, offset, hash, words per shingle, shingles per window."""
    split = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.coalesce("text", F.lit(""))).alias("words"))
    split = split.where("item_id is not null and size(words) > 0").distinct()
    n_words = F.size("words")
    parts = [
        split.where(n_words >= n if n == SHINGLE else n_words == n).select(
            "item_id", F.xxhash64("words").alias("item_key"), F.lit(n).alias("width"), (F.least(n_words, F.lit(window)) - n + 1).alias("need"), F.posexplode(_shingles(n)).alias("offset", "shingle")
        )
        for n in range(1, SHINGLE + 1)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def find_seeds(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Positions of the wanted shingles in all documents. Shingles shorter than usual are only formed if wanted."""
    widths = [r.width for r in wanted.select("width").distinct().collect()]  # at most SHINGLE numbers
    split = docs.select("doc_id", "text_key", words(F.col("text")).alias("words"))
    hashes = broadcast_if_small(wanted.select("shingle").distinct())
    found = None
    for n in widths or [SHINGLE]:
        part = split.select("doc_id", "text_key", F.posexplode(_shingles(n)).alias("pos", "shingle")).join(hashes, "shingle")
        found = part if found is None else found.unionByName(part)
    return found.distinct()


def copied_words(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Runs of words that documents share with items: ``doc_id, text_key, item_id, first, last``.

    ``docs`` has the columns of ``common.texts``. A run covers at least
    ``window`` consecutive item words, or the whole item if it is shorter.
    Documents without id are searched too.
    """
    wanted = stored(item_shingles(items, window), "item-shingles")
    seeds = stored(find_seeds(with_ids(docs), wanted), "seeds")
    # A window of which one shingle occurs nowhere cannot occur: an inner join on counts is enough.
    rarity = seeds.groupBy("shingle").agg(F.count("*").alias("seen"))
    ranked = wanted.join(rarity, "shingle", "left").withColumn("seen", F.coalesce("seen", F.lit(0)))
    starts = ranked.withColumn("back", F.explode(F.sequence(F.lit(0), F.col("need") - 1))).withColumn("start", F.col("offset") - F.col("back"))
    prefixes = (
        starts.groupBy("item_id", "item_key", "start", "need")
        .agg(F.count("*").alias("n"), F.min(F.struct("seen", "shingle", "offset")).alias("rarest"))
        .where("n = need and start >= 0 and rarest.seen > 0")
        .select("item_id", "item_key", F.col("rarest.shingle").alias("shingle"), F.col("rarest.offset").alias("offset"))
        .distinct()
    )
    align = (F.col("pos") - F.col("offset")).alias("shift")
    place = ["doc_id", "text_key", "item_id", "item_key", "shift"]
    candidates = seeds.join(broadcast_if_small(stored(prefixes, "prefixes")), "shingle").select("doc_id", "text_key", "item_id", "item_key", align).distinct()
    aligned = seeds.join(broadcast_if_small(wanted), "shingle").select("doc_id", "text_key", "item_id", "item_key", align, "pos", "width", "need")
    matched = aligned.join(candidates, place, "left_semi")
    run = F.col("pos") - F.row_number().over(Window.partitionBy(*place).orderBy("pos"))
    runs = matched.withColumn("run", run).groupBy(*place, "run", "width", "need").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    return without_marks(runs.where("last - first + 1 >= need").select("doc_id", "text_key", "item_id", "first", (F.col("last") + F.col("width") - 1).alias("last")))


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, min_share: float = 0.05) -> DataFrame:
    """Every row of ``docs`` with ``n_words, n_hit, item_ids`` and ``contaminated`` (at least ``min_share`` of its words copied).

    Documents without words or hits are clean and list no items.
    """
    runs = with_ids(stored(copied_words(docs, items, window), "copied-runs"))
    hit = runs.select("doc_id", "text_key", F.explode(F.sequence("first", "last")).alias("pos")).distinct()
    hits = hit.groupBy("doc_id", "text_key").agg(F.count("*").alias("n_hit"))
    named = runs.select("doc_id", "text_key", "item_id").distinct().groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    counted = with_ids(docs).withColumn("n_words", F.size(words(F.col("text"))).cast("long"))
    joined = counted.join(hits.join(named, ["doc_id", "text_key"]), ["doc_id", "text_key"], "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    found = joined.select(
        *docs.columns, "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), ((n_hit > 0) & (n_hit >= F.lit(min_share).cast("decimal(6,5)") * F.col("n_words"))).alias("contaminated")
    )
    return without_marks(found)


def decontaminate(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Share of benchmark words in every document, the items found, and whether it counts as contaminated."""
    found = contamination(texts(read(spark, dataset_dir, "documents")), read(spark, dataset_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated"
    )
