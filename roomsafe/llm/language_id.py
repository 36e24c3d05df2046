"""Language identification with high-dimensional random vectors.

Every letter has a random vector of +1 and -1.  A trigram's vector is the product of its letters' vectors,
each rotated by its place.  A text's vector is the sum over its trigrams, a language's prototype the sum
over its texts, and a text gets the language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
SYMBOLS = 1 << 12
BLOCK_TEXTS, BLOCK_GRAMS = 128, 200_000


@cache
def letter_symbols() -> np.ndarray:
    """Symbol of each code point; 0 for what is not a letter.  Far letters share symbols."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letters, np.arange(0x110000) % (SYMBOLS - 1) + 1, 0)


@cache
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols' vectors, rotated for the first, second and third place of a trigram."""
    vectors = np.random.default_rng(3).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return np.roll(vectors, 2, 1), np.roll(vectors, 1, 1), vectors


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigrams around each letter of the lower-cased text, and their counts."""
    symbols = letter_symbols()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    padded = np.concatenate([[0], symbols, [0]])
    grams = (padded[:-2] << 24 | padded[1:-1] << 12 | padded[2:])[symbols > 0]
    return np.unique(grams, return_counts=True)


def text_vectors(texts: list[str]) -> np.ndarray:
    """One row per text; zeros for a text without letters."""
    out, first, found, held = np.zeros((len(texts), DIMENSIONS), np.float32), 0, [], 0
    for k, text in enumerate(texts):
        found.append(trigrams(text))
        held += len(found[-1][0])
        if len(found) == BLOCK_TEXTS or held > BLOCK_GRAMS or k + 1 == len(texts):
            distinct, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            counts = np.zeros((len(found), len(distinct)), np.float32)
            counts[np.repeat(np.arange(len(found)), [len(g) for g, _ in found]), at] = np.concatenate([c for _, c in found])
            one, two, three = letter_vectors()
            grams = one[distinct >> 24] * two[distinct >> 12 & SYMBOLS - 1] * three[distinct & SYMBOLS - 1]
            out[first : k + 1] = counts @ grams.astype(np.float32)
            first, found, held = k + 1, [], 0
    return out


def language_prototypes(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages, in order, and their prototypes, learned from all rows with a text and a lang.

    Tasks add up their own texts; what reaches the driver is one vector per language.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                vectors, langs = text_vectors(rows.column(1).to_pylist()), np.array(rows.column(0).to_pylist(), object)
                for lang in set(langs):
                    sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "vector"])

    parts = documents.select("lang", "text").dropna().mapInArrow(summed, "lang string, vector array<double>")
    total = parts.select("lang", F.posexplode("vector").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
    rows = total.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "x")))["x"].alias("vector")).orderBy("lang").collect()
    return [r.lang for r in rows], np.array([r.vector for r in rows]).reshape(len(rows), DIMENSIONS)


def identify_language(documents: DataFrame, training: Column) -> DataFrame:
    """doc_id, lang_pred and score of every row, from its whole text.

    Prototypes are learned from rows where ``training`` is true and lang is not null.  score is the cosine
    with the chosen prototype, 0 if negative.  A text that is null or has no letter is ``und`` with score 0,
    as is every text when nothing could be learned; equal cosines go to the first language in order.
    """
    langs, prototypes = language_prototypes(documents.where(training))
    norms = np.linalg.norm(prototypes, axis=1)
    langs, directions = [x for x, n in zip(langs, norms) if n], (prototypes[norms > 0] / norms[norms > 0, None]).astype(np.float32)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*langs, "und"], object)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                vectors = text_vectors([t or "" for t in rows.column(1).to_pylist()])
                length = np.linalg.norm(vectors, axis=1)
                cosines = np.concatenate([vectors @ directions.T / np.maximum(length, 1e-9)[:, None], np.full((len(vectors), 1), -2)], 1)
                best = np.where(length > 0, cosines.argmax(1), len(langs))
                score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double")
