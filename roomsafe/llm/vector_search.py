"""Exact search for the vectors with the highest inner products, by ball trees.

Vectors are dealt over shards, each with its own ball tree.  A ball bounds the inner product of a query with
everything inside it, so balls are opened in order of that bound until it falls below the query's current
k-th score.  Queries first search the shard that holds them; the k-th score found there is then shared, and the
other shards are searched only above it.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsafe.session import cut_lineage

SHARD_ROWS, BLOCK_QUERIES, LEAF = 20_000, 2_000, 128
NO_SCORE = -(1 << 63)


def scaled_vectors(column: str, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; null for a vector that is null, empty, or holds a null or non-finite component."""
    whole = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(column) > 0) & whole, F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long")))


class BallTree:
    """Balls as rows of arrays: centre, radius, the range of points inside, and two children unless it is a leaf."""

    def __init__(self, points: np.ndarray):
        self.order, self.centres, self.radii, self.parts, self.children = np.arange(len(points)), [], [], [], []
        held = points.astype(np.float64)
        todo = [(0, len(points), None)]
        while todo:
            first, last, parent = todo.pop()
            inside = held[self.order[first:last]]
            centre = inside.mean(0)
            distance = np.linalg.norm(inside - centre, axis=1)
            if parent is not None:
                self.children[parent].append(len(self.radii))
            self.centres.append(centre)
            self.radii.append(distance.max(initial=0))
            self.parts.append((first, last))
            self.children.append([])
            if last - first > LEAF and self.radii[-1] > 0:
                one = inside[distance.argmax()]
                other = inside[np.linalg.norm(inside - one, axis=1).argmax()]
                side = np.argsort(inside @ (other - one), kind="stable")
                self.order[first:last] = self.order[first:last][side]
                middle = (first + last) // 2
                todo += [(first, middle, len(self.radii) - 1), (middle, last, len(self.radii) - 1)]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)
        self.points = points[self.order]

    def search(self, query: np.ndarray, ids: np.ndarray, own: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best points other than the one at ``own`` that score ``least`` or more; ties to smaller ids.

        ``ids`` are those of ``points``, and ``own`` is a place among them, or -1.  Bounds are rounded up, so a tie with the k-th score is always looked at.
        """
        length = np.linalg.norm(query.astype(np.float64))
        bounds = self.centres @ query + length * self.radii
        bounds += np.abs(bounds) * 1e-9 + length * 1e-6 + 1
        heap, found, scores = [(-bounds[0], 0)], np.zeros(0, np.int64), np.zeros(0, np.int64)
        while heap and -heap[0][0] >= least:
            ball = heappop(heap)[1]
            for child in self.children[ball]:
                heappush(heap, (-bounds[child], child))
            if not self.children[ball]:
                part = slice(*self.parts[ball])
                score = self.points[part] @ query
                keep = (score >= least) & (np.arange(*self.parts[ball]) != own)
                found, scores = np.concatenate([found, ids[part][keep]]), np.concatenate([scores, score[keep]])
                best = np.lexsort((found, -scores))[:k]
                found, scores = found[best], scores[best]
                if len(scores) == k:
                    least = max(least, int(scores[-1]))
        return found, scores


def search_group(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The best of one shard's vectors (id, v) for each query (row, id, v, least), without the query's own row."""
    found = []
    if vectors.num_rows and queries.num_rows:
        matrix = lambda t: t.column("v").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
        tree = BallTree(matrix(vectors))
        ids = vectors.column("id").to_numpy()[tree.order]
        for row, query, v, least in zip(*(queries.column(c).to_pylist() for c in ("row", "id")), matrix(queries), queries.column("least").to_pylist()):
            same = np.flatnonzero(ids == query)
            same = same[(tree.points[same] == v).all(1)]  # equal rows are alike, so any of them can be the query's own
            best, scores = tree.search(v, ids, int(same[0]) if len(same) else -1, k, least)
            found.append((np.full(len(best), row), np.full(len(best), query), best, scores))
    parts = [np.concatenate([f[n] for f in found]) if found else np.zeros(0, np.int64) for n in range(4)]
    return pa.table({name: pa.array(p, pa.int64()) for name, p in zip(("row", "query_id", "vec_id", "score"), parts)})


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k highest inner products for each query.

    ``vectors`` has vec_id and v, a vector of longs; rows with a null in either take no part.  ``queries``, a condition on id,
    picks the query rows.  Each searches all rows but itself; query rows that share a vec_id have k results each.  Ties go to smaller vec_ids, repeated rows are found as often as
    they occur, and vectors of different length are not compared.  A query finds fewer if there are fewer.

    Queries meet shards in blocks, so a group holds a few thousand queries and one shard at most.
    """
    rows = vectors.where("vec_id IS NOT NULL AND v IS NOT NULL").select(F.col("vec_id").cast("long").alias("id"), "v", F.size("v").alias("size"))
    asked = cut_lineage(rows.where(queries).select(F.monotonically_increasing_id().alias("row"), *(F.col(c).alias(c) for c in ("id", "v", "size"))))
    n_shards, n_blocks = (max(1, -(-frame.count() // n)) for frame, n in ((rows, SHARD_ROWS), (asked, BLOCK_QUERIES)))
    shard, block = F.pmod(F.xxhash64("id"), F.lit(n_shards)), F.pmod(F.xxhash64("row"), F.lit(n_blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    spread = rows.withColumn("shard", shard).withColumn("block", every(n_blocks))
    keys, out = ["size", "shard", "block"], "row long, query_id long, vec_id long, score long"
    search = lambda a, b: search_group(a, b, k)

    def searched(left: DataFrame) -> DataFrame:
        return left.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInArrow(search, out)

    home = asked.withColumns({"shard": shard, "block": block, "least": F.lit(NO_SCORE)})
    first = cut_lineage(searched(home))
    kth = first.groupBy("row").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
    shared = asked.join(kth, "row", "left").withColumn("least", F.when(F.col("n") >= k, F.col("kth")).otherwise(F.lit(NO_SCORE)))
    away = shared.select("row", "id", "v", "size", "least", shard.alias("home"), block.alias("block")).withColumn("shard", every(n_shards)).where("shard != home")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(searched(away)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
