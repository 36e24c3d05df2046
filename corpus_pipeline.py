"""From raw documents to sharded training data: quality, near-duplicates, benchmark leaks, mix, shards.

Each stage takes (spark, docs, folder) and returns the documents that go on; the last adds their shard.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsafe.llm.decontamination import find_items
from roomsafe.llm.mixing import mix, repeat_rows
from roomsafe.llm.near_dedup import near_duplicates
from roomsafe.llm.quality import keep_good, learn_quality
from roomsafe.llm.queries import SHARDS, quality_weights, table
from roomsafe.llm.sharding import place
from roomsafe.session import ensure_checkpoint_dir

LEAST_ITEM_WORDS = 8


def row_key() -> Column:
    """Tells rows apart that share a doc_id or have none; sorts by doc_id, rows without one last."""
    number = F.col("doc_id").cast("long")
    return F.struct(number.isNull().alias("unnamed"), F.coalesce(number, F.lit(0)).alias("number"), F.xxhash64("text").alias("text_key")).alias("doc_id")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not among ``keys``, a single column doc_id."""
    return docs.withColumn("__row_key", row_key()).join(keys.select(F.col("doc_id").alias("__row_key")).distinct(), "__row_key", "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, learned from all labels, does not reject."""
    return keep_good(docs, learn_quality(docs, table(spark, folder, "labels"), F.lit(True)))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates (runs of five words, similarity 0.8).

    Of rows that share doc_id and text, the one whose other columns sort first stays.
    """
    copies = near_duplicates(docs.select(row_key(), "text")).where("NOT kept")
    same = ["doc_id", "text"]
    first = without(docs, copies).groupBy(*same).agg(F.min(F.struct("doc_id", *(F.col(c) for c in docs.columns if c not in same))).alias("__rest"))
    return first.select(*(F.col(c) if c in same else F.col("__rest")[c].alias(c) for c in docs.columns))


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; items of under LEAST_ITEM_WORDS words are too common to reject a document."""
    return without(docs, find_items(docs.select(row_key(), "text"), table(spark, folder, "benchmark"), least_words=LEAST_ITEM_WORDS))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources reads them."""
    weighted = quality_weights(docs, table(spark, folder, "labels"))
    return repeat_rows(docs, mix(weighted, F.col("quality_weight")))


def sharded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the shard that they belong to."""
    return place(docs, SHARDS)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("source mix", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is written to the shared checkpoint folder and read again."""
    docs, out = table(spark, folder, "documents"), f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{n}")
        docs = spark.read.parquet(f"{out}/{n}")
    return docs
