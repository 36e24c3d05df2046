"""Standard runs of the corpus operators over a folder of tables, each taking (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsafe.llm.decontamination import find_items
from roomsafe.llm.language_id import identify_language
from roomsafe.llm.lexical_search import best_documents
from roomsafe.llm.mixing import document_sizes, mix
from roomsafe.llm.near_dedup import near_duplicates
from roomsafe.llm.quality import learn_quality, score_quality
from roomsafe.llm.repeated_text import removal_digests, remove_repeats
from roomsafe.llm.sharding import place
from roomsafe.llm.simhash_dedup import hex_digits, simhash_groups
from roomsafe.llm.token_counts import count_tokens
from roomsafe.llm.vector_search import scaled_vectors, top_inner_products
from roomsafe.llm.whitening import fit_whitening, whiten

SHARDS = [f"shard-{n:03d}" for n in range(64)]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(parts: int) -> Column:
    """A fixed fold of each document: crc32 of its id, written as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def held_out(result: DataFrame, parts: int, fold: int) -> DataFrame:
    """``result`` with held_out, true for documents of the fold that no label was learned from."""
    flag = F.coalesce(remainder(parts) == fold, F.lit(False)).alias("held_out")
    return result.select("doc_id", flag, *[c for c in result.columns if c != "doc_id"])


def quality_weights(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents' sizes for the mix with quality_weight: 3 if labelled good, 1 if labelled bad, 2 without a label."""
    known = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.max("quality").alias("__quality"))
    weight = F.when(F.col("__quality") == 1, 3.0).when(F.col("__quality") == 0, 1.0).otherwise(2.0)
    return document_sizes(documents).join(known, "doc_id", "left").withColumn("quality_weight", weight)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 64."""
    return place(table(spark, folder, "documents"), SHARDS).select("doc_id", "shard")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups on runs of four words at a similarity of 0.8."""
    return near_duplicates(table(spark, folder, "documents"), words=4, percent=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return held_out(identify_language(table(spark, folder, "documents"), remainder(4) != 2), 4, 2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document, better documents first."""
    weighted = quality_weights(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return mix(weighted, F.col("quality_weight")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding."""
    vectors = table(spark, folder, "embeddings").select("vec_id", scaled_vectors("embedding").alias("v"))
    return top_inner_products(vectors, F.col("id") % 100 == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the number of edited words."""
    return find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    return removal_digests(remove_repeats(table(spark, folder, "documents")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from two thirds of the labels."""
    documents = table(spark, folder, "documents")
    return held_out(score_quality(documents, learn_quality(documents, table(spark, folder, "labels"), remainder(3) != 1)), 3, 1)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts under the lower-casing vocabulary in the folder that TOKENIZER_DIR names."""
    return count_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share the most telling words with each benchmark item."""
    return best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight directions in which they vary most, at unit variance."""
    vectors = table(spark, folder, "embeddings").select("vec_id", scaled_vectors("embedding").alias("v"))
    return whiten(vectors, fit_whitening(vectors)).withColumn("deviation", F.col("deviation").try_cast("long"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents, grouped within three differing bits."""
    groups = simhash_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")
