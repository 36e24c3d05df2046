"""Exact ranked search for terms, with upper bounds from hashed max-sketches.

A term's impact on a document's score depends on how often it occurs there, on the document's length and on how rare the term
is.  Each document's impacts are folded into a short sketch: every term has a slot, and a slot keeps the greatest impact.  The
sum of a query's slots is never below its score.  One matrix product looks up all queries in the sketches of a block of
documents; documents are then scored exactly in falling order of their bounds, until no bound reaches the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsafe.llm.text_arrays import text_slices, word_hashes
from roomsafe.session import cut_lineage

BLOCK_ITEMS, BLOCK_CHARACTERS = 2048, 1 << 24
SLOTS, BLOCK_DOCUMENTS, FIRST_SCORED = 1024, 2048, 64
# Terms are runs of digits, ASCII letters and all other characters beyond ASCII.
_BETWEEN = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])


@dataclass(frozen=True)
class Items:
    """Queries of one block: ids, the sorted hashes of all their terms, and per query its terms' places there and their repeats."""

    ids: list[int]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def read_items(rows: list) -> Items:
    """Queries from rows with item_id and text, none of them null."""
    hashes = [word_hashes(data, offsets, _BETWEEN)[0] for r in rows for _, offsets, data in text_slices(pa.array([r.text]))]
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    counted = [np.unique(np.searchsorted(vocabulary, h), return_counts=True) for h in hashes]
    return Items([r.item_id for r in rows], vocabulary, [terms for terms, _ in counted], [repeats for _, repeats in counted])


def term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, size (all terms with repeats), and the places and counts of the terms in ``vocabulary``, for every row."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(1)):
                hashes, bounds = word_hashes(data, offsets, _BETWEEN)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                known = vocabulary[place] == hashes
                keys, counts = np.unique(row[known] * len(vocabulary) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(keys, np.arange(len(bounds)) * len(vocabulary)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (keys % len(vocabulary), counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(bounds) - 1), pa.array(np.diff(bounds)), *lists], ["doc_id", "size", "term", "tf"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(counted, "doc_id long, size long, term array<int>, tf array<int>")


class BestDocuments:
    """The k best documents of each query so far; ties go to smaller ids."""

    def __init__(self, items: Items, k: int):
        self.items, self.k = items, k
        self.ids, self.scores = ([np.zeros(0, np.int64) for _ in items.ids] for _ in range(2))
        self.least = np.ones(len(items.ids), np.int64)  # a score of 0 is no result
        self.slots = items.vocabulary % np.uint64(SLOTS)
        self.lookup = np.zeros((SLOTS, len(items.ids)))
        for n, (terms, repeats) in enumerate(zip(items.terms, items.repeats)):
            np.add.at(self.lookup[:, n], self.slots[terms], repeats)

    def add(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Look at a block of documents; ``row`` and ``term``, ascending, say where each impact belongs."""
        sketches = np.zeros((len(ids), SLOTS))
        np.maximum.at(sketches, (row, self.slots[term]), impact)
        bounds = sketches @ self.lookup * (1 + 1e-9)  # rounding never makes a bound too low
        keys, size = row * len(self.items.vocabulary) + term, len(self.items.vocabulary)
        for n in np.flatnonzero((bounds >= self.least).any(0)):
            open_ = np.flatnonzero(bounds[:, n] >= self.least[n])
            open_ = open_[np.argsort(-bounds[open_, n], kind="stable")]
            first, many = 0, FIRST_SCORED
            while first < len(open_) and bounds[open_[first], n] >= self.least[n]:
                part = open_[first : first + many]
                wanted = part[:, None] * size + self.items.terms[n]
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                self._keep(n, ids[part], np.where(keys[at] == wanted, impact[at], 0) @ self.items.repeats[n])
                first, many = first + many, many * 2

    def _keep(self, n: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[n], ids[scores > 0]]), np.concatenate([self.scores[n], scores[scores > 0]])
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids[n], self.scores[n] = ids[best], scores[best]
        if len(best) == self.k:
            self.least[n] = self.scores[n][-1]


def search_block(documents: DataFrame, items: Items, k: int) -> DataFrame:
    """item (its place in the block), doc_id and score of the best documents of each partition, the best of all among them."""
    index = cut_lineage(term_counts(documents, items.vocabulary))
    total = index.where("size > 0").agg(F.count("*").alias("documents"), F.sum("size").alias("terms")).first()
    holding = np.zeros(len(items.vocabulary), np.int64)
    for r in index.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        holding[r.term] = r["count"]
    weights = np.array([floor(1000 * log((2 * total.documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(items, k)
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                part = batch.slice(first, BLOCK_DOCUMENTS)
                term, tf = (part.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                row = np.repeat(np.arange(part.num_rows), part.column(2).value_lengths().to_numpy())
                length = 75 + 25 * part.column(1).to_numpy() * total.documents // total.terms
                best.add(part.column(0).to_numpy(), row, term, weights[term] * (10**9 * tf // (1000 * tf + 12 * length[row])))
        item = np.repeat(np.arange(len(items.ids)), [len(found) for found in best.ids])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (item, np.concatenate(best.ids), np.concatenate(best.scores))], ["item", "doc_id", "score"])

    return index.where("doc_id IS NOT NULL AND size(term) > 0").mapInArrow(searched, "item long, doc_id long, score long")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k documents that match each item's text best.

    ``documents`` has doc_id and text, ``items`` item_id and text.  Terms are runs of digits, letters and characters beyond
    ASCII; only A-Z is lower-cased.  A score adds, for each term of the item with its repeats, the rarity of the term times a
    share that grows with its count in the document and falls with the document's length (BM25 in whole numbers, k1 = 1.2 and
    b = 0.25).  Equal scores are ranked by doc_id; only scores above 0 count, so an item may have fewer documents, or none.
    Documents without a doc_id count in the statistics but are not ranked, those with a null text have no terms, and repeated
    rows are ranked one by one.  Items with a null id or text are left out, and equal items count once; different texts under
    one item_id are ranked apart.  Items are searched in blocks of limited number and length, so memory does not grow with them.
    """
    usable = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).dropna().distinct()
    size = usable.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("characters")).first()
    blocks = max(1, -(-size.items // BLOCK_ITEMS), -(-size.characters // BLOCK_CHARACTERS))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")

    def searched(block: int) -> DataFrame:
        held = read_items(usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect())
        if not len(held.vocabulary):
            return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
        ranked = search_block(documents, held, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = ranked.select(F.element_at(F.lit(held.ids), F.col("item").cast("int") + 1).cast("long").alias("item_id"), "rank", "doc_id", "score")
        return cut_lineage(found) if blocks > 1 else found  # lets go of this block's items before the next are read

    return reduce(DataFrame.unionByName, map(searched, range(blocks)))
