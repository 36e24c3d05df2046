"""Near-duplicate documents by 64-bit SimHash fingerprints, linked with BK-trees.

Each bit of a fingerprint is the majority vote of the hashes of the document's word shingles, so similar texts differ in few
bits.  Two fingerprints within a radius of r bits agree on one of r + 1 parts of their bits, and on one of r + 1 parts of the
rest: fingerprints that share such bits make a bucket, cut into shards of limited size.  Each shard grows a BK-tree, in which
a child is keyed by its integer Hamming distance to the parent.  The trees go to all fingerprints of their bucket, which follow
only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from roomsafe.functions.components import connected_components
from roomsafe.session import cut_lineage

SEED = 42
SHARD, SLICE, ASKED = 1024, 1 << 14, 512
_FAR = 65  # one more than the greatest distance
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_PLACE = np.arange(8) * 256


def fingerprint(text: bytes | None, words: int) -> int:
    """A bit is set if it is set in over half the hashes of the text's runs of ``words`` words; 0 without words."""
    found = (text or b"").lower().split()  # bytes change and split at ASCII characters only
    if not found:
        return 0
    size, total, votes = min(words, len(found)), max(1, len(found) - words + 1), np.zeros((8, 8), np.int64)
    for first in range(0, total, 1 << 16):
        part = found[first : first + (1 << 16) + size - 1]
        digests = b"".join([xxh64_digest(b" ".join(run), SEED) for run in zip(*(part[k:] for k in range(size)))])
        octets = np.frombuffer(digests, np.uint8).reshape(-1, 8) + _PLACE
        votes += np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(votes.ravel() * 2 > total).view(">i8")[0])


def fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and fingerprint, a long with the 64 bits, for every row."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(marked, "doc_id long, fingerprint long")


def shared_bits(radius: int) -> list[int]:
    """Masks such that any two fingerprints within ``radius`` bits agree on all bits of at least one."""
    masks = []
    for part in np.array_split(np.arange(64), radius + 1):
        rest = np.setdiff1d(np.arange(64), part)
        masks += [sum(1 << int(bit) for bit in (*part, *more)) for more in np.array_split(rest, radius + 1)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def planted(values: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent of each value and its distance to it, for one BK-tree per root; ``roots`` has each value's place of its root."""
    parent, apart = np.full(len(values), -1), np.zeros(len(values), np.int64)
    waiting = np.flatnonzero(roots != np.arange(len(values)))
    at = roots[waiting]
    while len(waiting):
        edge = at * _FAR + np.bitwise_count(values[waiting] ^ values[at])
        edges, first, group = np.unique(edge, return_index=True, return_inverse=True)
        child = waiting[first]  # the first value at a distance takes the edge, the others go on below it
        parent[child], apart[child] = edges // _FAR, edges % _FAR
        below = child[group] != waiting
        waiting, at = waiting[below], child[group][below]
    return parent, apart


def within(values: np.ndarray, order: np.ndarray, edges: np.ndarray, asked: np.ndarray, roots: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``asked``, place in ``values``) of all pairs within the radius, each searched from its root.

    ``edges`` holds parent and distance of the children in ``order``, ascending.
    """
    who, node, found = np.arange(len(asked)), roots, []
    while len(who):
        apart = np.bitwise_count(asked[who] ^ values[node]).astype(np.int64)
        near = apart <= radius
        found.append((who[near], node[near]))
        low = np.searchsorted(edges, node * _FAR + np.maximum(apart - radius, 0))
        many = np.searchsorted(edges, node * _FAR + np.minimum(apart + radius, 64), "right") - low
        who, node = np.repeat(who, many), order[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]
    return np.concatenate([who for who, _ in found]), np.concatenate([node for _, node in found])


def join_groups(least: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
    """Let ``least``, the first member of each member's group, follow from the further links (one, two)."""
    while len(one):
        a, b = least[one], least[two]
        least[np.maximum(a, b)] = np.minimum(a, b)
        while (least[least] != least).any():
            least[:] = least[least]
        apart = least[one] != least[two]
        one, two = one[apart], two[apart]


def shard_trees(marks: DataFrame, radius: int) -> DataFrame:
    """bucket, shard, and the shard's tree: its values with their parents' places and distances.  ``marks`` has distinct fingerprints."""
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(mask))) for n, mask in enumerate(shared_bits(radius))])
    keyed = marks.select("fingerprint", F.explode(keys).alias("bucket"))
    crowds = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shard = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("n") / SHARD)).alias("shard")
    lists = keyed.join(crowds, "bucket").select("bucket", shard, "fingerprint").groupBy("bucket", "shard").agg(F.collect_list("fingerprint").alias("value"))

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, offsets, values in list_slices(batch, 2):
                sizes = np.diff(offsets)
                parent, apart = planted(values, np.repeat(offsets[:-1], sizes))
                local = np.where(parent < 0, -1, parent - np.repeat(offsets[:-1], sizes))
                trees = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x)) for x in (values.view(np.int64), local.astype(np.int32), apart.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *trees], ["bucket", "shard", "value", "parent", "apart"])

    return lists.mapInArrow(grown, "bucket long, shard long, value array<long>, parent array<int>, apart array<int>")


def list_slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Consecutive rows with about SLICE list entries in all: the rows, the lists' offsets, and their entries as unsigned numbers."""
    ends = np.cumsum(batch.column(column).value_lengths().to_numpy())
    first = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE, "right")))
        part = batch.slice(first, last - first)
        yield part, np.concatenate([[0], np.cumsum(part.column(column).value_lengths().to_numpy())]), part.column(column).flatten().to_numpy().view(np.uint64)
        first = last


def near_links(marks: DataFrame, radius: int) -> DataFrame:
    """(u, v) between fingerprints: they join exactly those that links within the radius join, directly or over others."""
    trees = cut_lineage(shard_trees(marks, radius))
    asking = trees.select("bucket", F.col("shard").alias("other"), F.col("value").alias("asked"))
    pairs = trees.join(asking, "bucket").where("other <= shard").select("value", "parent", "apart", "asked")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, offsets, values in list_slices(batch, 0):
                start = np.repeat(offsets[:-1], np.diff(offsets))
                parent, apart = (part.column(k).flatten().to_numpy().astype(np.int64) for k in (1, 2))
                edges = np.where(parent < 0, -1, (parent + start) * _FAR + apart)
                order = np.argsort(edges, kind="stable")
                asked = part.column(3).flatten().to_numpy().view(np.uint64)
                roots = np.repeat(offsets[:-1], part.column(3).value_lengths().to_numpy())
                every, least = np.concatenate([values, asked]), np.arange(len(values) + len(asked))
                for first in range(0, len(asked), ASKED):
                    who, node = within(values, order, edges[order], asked[first : first + ASKED], roots[first : first + ASKED], radius)
                    join_groups(least, who + first + len(values), node)
                u, v = every.view(np.int64), every[least].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x[u != v]) for x in (u, v)], ["u", "v"])

    return pairs.mapInArrow(linked, "u long, v long").distinct()


def simhash_groups(documents: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Groups of documents with like fingerprints: doc_id, fingerprint (a long with its 64 bits) and component_id, for every row.

    Texts are lower-cased (A-Z) and split at ASCII white space.  The XXH64 hashes of all runs of ``words`` words, repeats
    included, vote on each bit; a shorter text is one run.  Documents whose fingerprints differ in at most ``radius`` bits
    are linked, and component_id is the smallest doc_id reachable over links.  A text that is null or has no word has
    fingerprint 0, linked like any other.  A row without a doc_id has a fingerprint, but links nothing and has no component_id.
    Repeated rows count as copies of one document.  All links within the radius are found.
    """
    marked = cut_lineage(fingerprints(documents, words))
    marks = cut_lineage(marked.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    links = cut_lineage(near_links(marks.select("fingerprint"), radius))
    ends = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    groups = connected_components(ends, links).withColumnRenamed("node", "fingerprint")
    classes = marks.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = classes.join(classes.groupBy("component").agg(F.min("least_id").alias("component_id")), "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def hex_digits(mark: Column) -> Column:
    """A fingerprint's 64 bits as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(mark), 16, "0"))
