"""Document quality by a generalised additive model with pairwise interactions.

The model adds up one lookup table per feature and one per chosen pair of features.  The tables are
learned by boosting: feature after feature, in many rounds, a shallow tree over the feature's bins takes a
small step towards the labels.  Scoring a document is one table lookup per feature and pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsafe.llm.text_arrays import text_slices, word_bounds, word_hashes

TRAINING_ROWS = 50_000
FEATURES = ("bytes", "words", "word_length", "upper_case", "digits", "sentence_marks", "symbols", "lines",
            "distinct_words", "repeated_words", "bare_words", "long_words")


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """FEATURES of each document of a slice; all 0 for an empty text."""
    n_bytes = np.diff(offsets)
    starts, ends, per_document = word_bounds(data, offsets)
    hashes, _ = word_hashes(data, offsets)
    n_words = np.diff(per_document)

    def share(flags: np.ndarray, bounds: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(total[bounds]) / np.maximum(of, 1)

    letter = (data | 32) - np.uint8(97) < 26
    digit = data - np.uint8(48) < 10
    marks = np.isin(data, np.frombuffer(b".,;:?'\"-()", np.uint8))
    letters = np.diff(np.concatenate([[0], np.cumsum(letter)])[offsets])
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
    same[per_document[:-1][n_words > 0]] = False
    plain_end = letter[ends - 1] | (data[ends - 1] >= 128)
    distinct = [len(np.unique(hashes[a:b])) for a, b in zip(per_document[:-1], per_document[1:])]
    return np.stack([
        np.log1p(n_bytes), np.log1p(n_words), share(ends - starts, per_document, n_words),
        share(letter & (data < 97), offsets, letters), share(digit, offsets, n_bytes), share(marks, offsets, n_bytes),
        share((data > 32) & (data < 127) & ~letter & ~digit & ~marks, offsets, n_bytes), share(data == 10, offsets, n_bytes),
        distinct / np.maximum(n_words, 1), share(same, per_document, n_words), share(plain_end, per_document, n_words),
        share(ends - starts > 20, per_document, n_words),
    ], 1).astype(np.float32)


def best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Where to split bins in two, and the gain; bins before the cut go left."""
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    if not len(left_g):
        return 0, 0.0
    all_g, all_w = gradient.sum(), weight.sum()
    gain = left_g**2 / (left_w + 1) + (all_g - left_g) ** 2 / (all_w - left_w + 1) - all_g**2 / (all_w + 1)
    return int(gain.argmax()) + 1, float(gain.max())


def shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values, spread over the bins, of a tree with up to four leaves.

    Two-dimensional bins are split along the first axis, then each half along the second.
    """
    step = np.zeros_like(gradient)
    flat = gradient.ndim == 1
    cut, _ = best_cut(gradient if flat else gradient.sum(1), weight if flat else weight.sum(1))
    for half in (slice(0, cut), slice(cut, None)):
        g, w = gradient[half], weight[half]
        if g.size:
            inner, _ = best_cut(g if flat else g.sum(0), w if flat else w.sum(0))
            for part in (slice(0, inner), slice(inner, None)):
                at = part if flat else (slice(None), part)
                step[half][at] = g[at].sum() / (w[at].sum() + 1)
    return step


@dataclass
class AdditiveModel:
    """Log-odds as a base plus one table per feature and per pair of features."""

    base: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, features[:, k], "right") for k, c in enumerate(self.cuts)]) if self.cuts else np.zeros((0, len(features)), int)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        bins = self.bins(features)
        total = np.full(len(features), self.base)
        for of, table in self.tables.items():
            total += table[tuple(bins[k] for k in of)]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6, most_bins: int = 32, rate: float = 0.15) -> AdditiveModel:
    """Learn the tables by cyclic boosting; without both labels the model is their smoothed base rate."""
    model = AdditiveModel(float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))))
    if len(np.unique(labels)) < 2:
        return model
    model.cuts = [np.unique(np.quantile(features[:, k], np.linspace(0, 1, most_bins + 1)[1:-1])) for k in range(features.shape[1])]
    bins, total = model.bins(features), np.full(len(labels), model.base)

    def boost(terms: list[tuple[int, ...]]) -> None:
        nonlocal total
        shapes = [tuple(len(model.cuts[k]) + 1 for k in of) for of in terms]
        cells = [np.ravel_multi_index([bins[k] for k in of], shape) for of, shape in zip(terms, shapes)]
        model.tables |= {of: np.zeros(shape) for of, shape in zip(terms, shapes)}
        for _ in range(rounds):
            for of, shape, cell in zip(terms, shapes, cells):
                odds = 1 / (1 + np.exp(-total))
                size = int(np.prod(shape))
                step = rate * shallow_tree(np.bincount(cell, labels - odds, size).reshape(shape), np.bincount(cell, odds * (1 - odds), size).reshape(shape))
                model.tables[of] += step
                total = total + step.ravel()[cell]

    boost([(k,) for k in range(len(model.cuts))])
    odds, gains = 1 / (1 + np.exp(-total)), {}
    for a, b in combinations(range(len(model.cuts)), 2):
        cell = bins[a] // 4 * most_bins + bins[b] // 4
        gains[a, b] = (np.bincount(cell, labels - odds) ** 2 / (np.bincount(cell, odds * (1 - odds)) + 1)).sum()
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs])
    return model


def slice_features(batch: pa.RecordBatch, text: int) -> np.ndarray:
    """FEATURES of each row's whole text; ``text`` is the place of its column."""
    parts = [text_features(data, offsets) for _, offsets, data in text_slices(batch.column(text))]
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)), np.float32)


def learn_quality(documents: DataFrame, labels: DataFrame, training: Column, most_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """The model for ``labels`` (doc_id, quality 0 or 1) where ``training``, a condition on doc_id, is true.

    At most ``most_rows`` labelled documents are used, picked by a hash of doc_id.  Each sends its FEATURES, a dozen
    numbers, to the driver.  A document labelled both ways counts as good; without usable labels every score is 0.5.
    """
    known = labels.where(training & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.FixedSizeListArray.from_arrays(pa.array(slice_features(batch, 2).ravel()), len(FEATURES)).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1).cast(pa.int32()), features], ["doc_id", "quality", "features"])

    chosen = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.col("doc_id").cast("long"), "quality", "text")
    rows = chosen.mapInArrow(measured, "doc_id long, quality int, features array<float>").toArrow()
    rows = rows.take(pa.array(np.argsort(rows.column("doc_id").to_numpy(), kind="stable")))
    values = rows.column("features").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit_additive_model(values, rows.column("quality").to_numpy().astype(float))


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id, score (0 to 1, higher for label 1) and predicted (1 from 0.5) of every row's whole text; null reads as empty."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(slice_features(batch, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64()), pa.array(score >= 0.5).cast(pa.int32())], ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double, predicted int")


def keep_good(documents: DataFrame, model: AdditiveModel, least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores ``least`` or more."""
    text = documents.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(slice_features(batch, text)) >= least))

    return documents.mapInArrow(kept, documents.schema)
