"""Near-duplicate documents by b-bit minwise hashing, confirmed on full shingle sets.

A document is the set of its distinct word shingles.  Minima of that set under many hash functions give
(a) bands: documents that agree on all minima of a band become candidates, and (b) a sketch of the two low
bits of each minimum, from which the similarity of two candidates is estimated by counting bits, corrected
for bits that agree by chance.  Candidates whose estimate is near or above the threshold are compared exactly.
Texts with the same set count once, and only links that can join two groups are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsafe.functions.components import connected_components
from roomsafe.llm.text_arrays import U64, document_key, mixed, shingle_hashes, text_slices, word_hashes
from roomsafe.session import cut_lineage

BANDS, BAND_ROWS = 32, 5
MINIMA = BANDS * BAND_ROWS
SKETCH_WORDS = MINIMA * 2 // 64
BLOCK = 4096
_DRAW = np.random.default_rng(5)
_FACTORS = _DRAW.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _DRAW.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_BAND_FACTORS = _DRAW.integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=U64) * U64(2) + U64(1)
_PLACES = U64(1) << (2 * np.arange(32, dtype=U64))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The distinct shingles of each document of a slice, as sorted hashes."""
    hashes, bounds = shingle_hashes(*word_hashes(data, offsets), words)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of a set under each hash function."""
    short, least = (shingles >> U64(32)).astype(np.uint32), np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(short), 256):
        np.minimum(least, (short[first : first + 256, None] * _FACTORS + _SHIFTS).min(0), out=least)
    return least


def set_names(shingles: np.ndarray) -> tuple[int, int]:
    """Two independent 64-bit names of a set."""
    again = mixed(shingles + U64(len(shingles)))
    return int(again.sum().astype(np.int64)), int(np.bitwise_xor.reduce(mixed(again)).astype(np.int64))


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, the set's names, its bands and its sketch, for every row."""
    key, kind = document_key(documents)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(1)):
                sets = shingle_sets(data, offsets, words)
                least = np.stack([minima(s) for s in sets])
                bands = mixed((least.astype(U64).reshape(-1, BANDS, BAND_ROWS) * _BAND_FACTORS).sum(2))
                low = (least * np.uint32(0x9E3779B1) >> np.uint32(30)).astype(U64)
                sketch = (low.reshape(len(sets), SKETCH_WORDS, 32) * _PLACES).sum(2)
                names = [set_names(s) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([a for a, _ in names], pa.int64()), pa.array([b for _, b in names], pa.int64()),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                    pa.FixedSizeListArray.from_arrays(pa.array(sketch.view(np.int64).ravel()), SKETCH_WORDS).cast(pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "node", "name", "bands", "sketch"])

    return documents.select(key, "text").mapInArrow(
        signed, f"doc_id {kind}, n_shingles long, node long, name long, bands array<long>, sketch array<long>")


def estimates(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated similarity of each sketch in ``one`` (rows) with each in ``many`` (columns)."""
    differ = np.zeros((len(one), len(many)), np.int64)
    for k in range(SKETCH_WORDS):
        x = one[:, k, None] ^ many[None, :, k]
        differ += np.bitwise_count((x | x >> U64(1)) & U64(0x5555555555555555))
    return 1 - differ / MINIMA / 0.75


def in_blocks(rows: DataFrame, key: str, size: int, *columns: str) -> DataFrame:
    """Lists ``x`` of the rows (node, component, sketch, ...) of each ``key`` that hold more than one component.

    ``n`` is the number of rows of the key.  Beyond ``size`` rows a key is split into blocks, and each two blocks
    make a list, so that all its rows still meet.
    """
    blocks = F.ceil(F.col("n") / size)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    pair = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    groups = dealt.select(key, *pair, F.struct("node", "component", "sketch", *columns).alias("x")).groupBy(key, "low", "high").agg(
        F.collect_list("x").alias("x"), F.min("x.component").alias("least"), F.max("x.component").alias("most"))
    return groups.where("least < most").select("x")


def compared(batch: pa.RecordBatch, least: float) -> Iterator[tuple[pa.Array, np.ndarray, int, np.ndarray]]:
    """For blocks of rows of each list: the list, its nodes, the block's first row, and the block's estimates with the whole list.

    Estimates under ``least`` and those within a component are -1.
    """
    bounds = batch.column(0).offsets.to_numpy().tolist()
    for a, b in zip(bounds[:-1], bounds[1:]):
        rows = batch.column(0).values.slice(a, b - a)
        node, component = (rows.field(k).to_numpy() for k in (0, 1))
        sketch = rows.field(2).flatten().to_numpy().view(U64).reshape(-1, SKETCH_WORDS)
        for first in range(0, b - a, 512):
            like = estimates(sketch[first : first + 512], sketch)
            like[(component[first : first + 512, None] == component) | (like < least)] = -1
            yield rows, node, first, like


def nearest_partners(rows: DataFrame, least: float) -> DataFrame:
    """(u, v): for each node the most similar one, by estimate, of another component in a common bucket."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, node, first, like in compared(batch, least):
                to = like.argmax(1)
                best = like[np.arange(len(like)), to]
                at = np.flatnonzero(best >= 0)
                yield pa.RecordBatch.from_arrays([pa.array(node[first + at]), pa.array(node[to[at]]), pa.array(best[at])], ["u", "v", "estimate"])

    pairs = in_blocks(rows, "bucket", BLOCK).mapInArrow(found, "u long, v long, estimate double")
    return pairs.groupBy("u").agg(F.max_by("v", "estimate").alias("v"))


def open_nodes(rows: DataFrame, least: float) -> DataFrame:
    """(u, v): nodes that may still be linked to another component, each with the first such node of its bucket."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hub = None
            for _, node, first, like in compared(batch, least):
                at = first + np.flatnonzero(like.max(1) >= 0)
                hub = None if first == 0 else hub
                if len(at):
                    hub = node[at[0]] if hub is None else hub
                    yield pa.RecordBatch.from_arrays([pa.array(node[at]), pa.array(np.full(len(at), hub))], ["u", "v"])

    return in_blocks(rows, "bucket", BLOCK).mapInArrow(found, "u long, v long").distinct()


def shared_percent(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    both = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * both >= percent * (len(one) + len(two) - both)


def remaining_links(rows: DataFrame, least: float, percent: int) -> DataFrame:
    """(u, v): confirmed links that join all components with a link between them, and no more than that takes in a list.

    ``rows`` has cluster, n, node, component, sketch and shingles; nodes that may be linked share a cluster.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, joined = [], {}

            def root(component: int) -> int:
                while component in joined:
                    component = joined[component]
                return component

            for rows, node, first, like in compared(batch, least):
                if first == 0:
                    joined.clear()
                    sets, component = [np.frombuffer(x.as_buffer(), U64) for x in rows.field(3)], rows.field(1).to_numpy().tolist()
                for k, to in zip(*(x.tolist() for x in np.nonzero((like >= 0) & (node[first : first + len(like), None] < node)))):
                    one, two = root(component[first + k]), root(component[to])
                    if one != two and shared_percent(sets[first + k], sets[to], percent):
                        joined[one] = two
                        links.append((node[first + k], node[to]))
            u, v = (pa.array([x[k] for x in links], pa.int64()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([u, v], ["u", "v"])

    return in_blocks(rows, "cluster", BLOCK // 4, "shingles").mapInArrow(found, "u long, v long")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full sets share at least ``percent`` of their union."""
    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [shared_percent(*(np.frombuffer(x.as_buffer(), U64) for x in pair), percent) for pair in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    first, second = sets.select(F.col("node").alias("u"), F.col("shingles").alias("a")), sets.select(F.col("node").alias("v"), F.col("shingles").alias("b"))
    return pairs.select("u", "v").join(first, "u").join(second, "v").select("u", "v", "a", "b").mapInArrow(checked, "u long, v long")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id and kept, for every row.

    Texts are lower-cased (A-Z) and split at ASCII white space; n_shingles is the number of distinct runs of
    ``words`` words, a shorter text being one run.  Two documents are linked if they share at least ``percent``
    of the union of their runs.  component_id is the smallest doc_id reachable over links, and kept is true
    for the document that bears it.  A text that is null or has no word is linked with nothing.  A row without
    a doc_id is linked with nothing, has no component_id and is kept.  Two documents at the threshold miss each other in all
    bands with a chance of about 3 in a million.  doc_id may be a struct without nulls, where one number does not tell rows apart.
    """
    signed = cut_lineage(signatures(documents, words))
    texts = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("node", "name").agg(
        F.min(F.struct("doc_id", "bands", "sketch")).alias("x")).select("node", "name", "x.*")
    in_bucket = texts.select("node", F.explode("bands").alias("bucket"))
    shared = in_bucket.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    crowded = cut_lineage(in_bucket.join(shared, "bucket"))
    nodes = crowded.select("node").distinct()
    involved = cut_lineage(texts.select("node", "doc_id", "sketch").join(nodes, "node", "left_semi"))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in text_slices(batch.column(0)):
                sets = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays([pa.array([set_names(s)[0] for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    wanted = documents.select(document_key(documents)[0], "text").join(involved.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = cut_lineage(wanted.select("text").mapInArrow(with_sets, "node long, shingles binary").join(nodes, "node", "left_semi").dropDuplicates(["node"]))

    least = percent / 100 - 5 * sqrt((0.25 + percent / 100 * 0.75) * (1 - percent / 100) * 0.75 / MINIMA) / 0.75
    sketched = crowded.join(involved.select("node", "sketch"), "node")
    apart = involved.select("node", F.col("node").alias("component"))
    edges = cut_lineage(confirmed(nearest_partners(sketched.join(apart, "node"), least), sets, percent))  # most links
    groups = cut_lineage(connected_components(nodes, edges))
    # What may still link two components is compared in full, each node once with its cluster.
    doubtful = cut_lineage(open_nodes(sketched.join(groups, "node"), least))
    clusters = cut_lineage(connected_components(doubtful.select(F.col("u").alias("node")).distinct(), doubtful).withColumnRenamed("component", "cluster"))
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
    rows = clusters.join(sizes, "cluster").join(groups, "node").join(involved.select("node", "sketch"), "node").join(sets, "node")
    last = cut_lineage(remaining_links(rows, least, percent))
    if not last.isEmpty():
        groups = cut_lineage(connected_components(nodes, edges.unionByName(last)))

    classes = texts.select("node", "name", F.col("doc_id").alias("least_id")).join(groups, "node", "left")
    classes = classes.withColumn("component", F.coalesce("component", "node"))
    named = classes.join(classes.groupBy("component").agg(F.min("least_id").alias("component_id")), "component").select("node", "name", "component_id")
    result = signed.select("doc_id", "n_shingles", "node", "name").join(named, ["node", "name"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
