"""From raw documents to packed training sequences, in five stages.

Toxic documents go first, then lines that other documents have too, then near
duplicates and documents with benchmark passages; what is left is packed. Each
stage reads what the one before it has written to the shared working folder,
so a failed run loses no finished stage's work to lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.llm import decontaminate, line_dedup, near_duplicates, packing, toxicity
from slowscope.llm.common import carried, read, stored, texts


def drop_toxic(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.train(texts(docs), read(spark, dataset_dir, "labels"))
    return toxicity.score(carried(docs), model).where("score < 0.5").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """All documents, without lines that one with a smaller id has."""
    kept = line_dedup.keep_lines(carried(docs), line_dedup.drop_bitmaps(texts(docs)))
    changed = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType))
    return kept.select(F.when(F.col("n_dropped") > 0, changed).otherwise(F.col("row")).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.keep_one(carried(docs), near_duplicates.near_duplicates(texts(docs))).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark words."""
    return decontaminate.contamination(carried(docs), read(spark, dataset_dir, "benchmark")).where("not contaminated").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack(docs.select("doc_id", packing.byte_length().alias("tokens")), "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = read(spark, dataset_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, dataset_dir), name.replace(" ", "-"))
    return docs
