"""Mixing sources to target weights by weighted random order within each source.

A source's target is its share of a word budget.  The source is read in complete epochs while they fit;
the rest is a weighted random selection: each document draws an exponential variable divided by its
quality weight, the source is sorted by it, and documents are taken while their running size fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_ROWS = 1_000
LEAST_WEIGHT = 1e-6
# Parts of a source's documents whose quality weights stand for all when its random order is cut into ranges.
WEIGHT_SAMPLES = [n / 32 for n in range(1, 32, 2)]


def word_count(text: Column) -> Column:
    """Number of words, runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """The target of each source from a table (source, source_size, n_rows) with a row per source.

    Sources in order of code point, null last, weigh ``weights`` in turn and share the sum of all sizes.
    No target exceeds ``most`` times its source's size; what is cut is shared by weight among the others.
    That limit is the level at which capped targets plus level times the weights of the rest make the budget,
    found by one pass over the sources in the order in which they reach their cap.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weighted = sizes.withColumns({
        "__weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")),
        "__cap": F.col("source_size") * F.lit(float(most)),
    }).withColumn("__reach", F.col("__cap") / F.col("__weight"))
    order = Window.orderBy("__reach", F.col("source").isNull(), "source")
    before, rest, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("__cap").over(before), F.lit(0.0))) / F.sum("__weight").over(rest)
    found = weighted.withColumn("__level", level).withColumn(
        "__level", F.min(F.when(F.col("__level") <= F.col("__reach"), F.struct("__reach", "__level"))).over(everything)["__level"])
    return found.select(*sizes.columns,
                        F.least("__cap", F.coalesce(F.col("__level") * F.col("__weight"), F.col("__cap"))).alias("target"))


def document_sizes(documents: DataFrame) -> DataFrame:
    """What ``mix`` needs of each document: doc_id, source, size in words, and text_key, a hash of the text."""
    return documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_key"))


def mix(sizes: DataFrame, quality: Column, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 17) -> DataFrame:
    """How often the mix reads each document: doc_id, text_key, size, source_size, target, copies, taken.

    ``sizes`` comes from ``document_sizes``; ``quality`` is any positive weight, null counting as 1 and less than
    LEAST_WEIGHT as that.  Only the proportions of the weights matter.
    The draw depends on doc_id, text_key and ``seed`` alone, so reruns agree.  The document at which the budget
    ends is taken if that brings the source nearer to its target.  Empty and null texts have size 0, are
    read with the complete epochs and take no words.  Repeated rows are separate documents.

    Running sizes are summed in two steps, within ranges of the random order and over the ranges, so
    that no task holds a whole source.  The ranges follow the distribution that the source's weights
    give the random order, so they hold about as many documents each.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_key"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    weight = F.greatest(F.coalesce(quality.cast("double"), F.lit(1.0)), F.lit(LEAST_WEIGHT))
    rows = sizes.select("doc_id", "source", "size", "text_key", weight.alias("__quality")).withColumn("__order", -F.log(draw) / F.col("__quality"))
    sources = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows"), F.percentile_approx("__quality", WEIGHT_SAMPLES).alias("__weights"))
    targets = source_targets(sources, weights, most).withColumns({
        "__epochs": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1)),
        "__ranges": F.ceil(F.col("n_rows") / GROUP_ROWS),
    }).withColumn("__rest", F.col("target") - F.col("__epochs") * F.col("source_size"))
    held = lambda order: F.aggregate("__weights", F.lit(0.0), lambda total, weight: total + 1 - F.exp(-weight * order)) / F.size("__weights")
    placed = rows.join(targets.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))).withColumn(
        "__range", F.floor(held(F.col("__order")) * F.col("__ranges")))
    in_range = Window.partitionBy("source", "__range").orderBy("__order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    per_range = placed.groupBy("source", "__range").agg(F.sum("size").alias("__held"))
    earlier = Window.partitionBy("source").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_range.select(F.col("source").alias("__of"), F.col("__range").alias("__at"),
                              F.coalesce(F.sum("__held").over(earlier), F.lit(0)).alias("__start"))
    summed = placed.withColumn("__run", F.sum("size").over(in_range)).join(
        starts, F.col("source").eqNullSafe(F.col("__of")) & (F.col("__range") == F.col("__at")))
    middle = F.col("__start") + F.col("__run") - F.col("size") / 2
    copies = (F.col("__epochs") + F.when((F.col("size") > 0) & (middle <= F.col("__rest")), 1).otherwise(0)).cast("long")
    return summed.select("doc_id", "text_key", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def repeat_rows(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``documents``, each as often as ``mixed``, the result of ``mix``, reads it; equal rows count as one."""
    often = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).agg(F.max("copies").alias("__copies"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key"))
    read = documents.join(often, same).withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), "__copies")))
    return read.select(*[F.col(f"`{c}`") for c in documents.columns])
