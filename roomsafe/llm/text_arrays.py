"""Whole texts as flat numpy arrays: slices of Arrow string columns, words and word hashes.

Every function works on the UTF-8 bytes of many documents at once.  A slice holds a few megabytes of
text (or one longer document), so the working memory of a task does not depend on the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def document_key(documents: DataFrame) -> tuple[Column, str]:
    """The doc_id and its type: a struct as it is, anything else as a long."""
    kind = documents.schema["doc_id"].dataType
    kind = kind.simpleString() if isinstance(kind, StructType) else "long"
    return F.col("doc_id").cast(kind).alias("doc_id"), kind


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, byte offsets of its rows, bytes) for consecutive rows of about ``limit`` bytes; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, held = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


@cache
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random value of each byte, and powers of the base and of its inverse up to ``size``."""
    values = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=U64)
    powers = np.full(size, _BASE, U64)
    inverse = np.full(size, pow(_BASE, -1, 1 << 64), U64)
    powers[0] = inverse[0] = 1
    return values, np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def powers_for(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash tables, made for sizes in powers of two so that few are built."""
    return _tables(1 << max(21, int(size).bit_length()))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word."""
    h = h ^ (h >> U64(32))
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    return h


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash, one entry longer than the bytes, for ``range_hashes``."""
    values, powers, _ = powers_for(len(data) + 1)
    out = np.zeros(len(data) + 1, U64)
    np.cumsum(values[data] * powers[: len(data)], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end); equal bytes give equal hashes wherever they stand."""
    return (prefix[ends] - prefix[starts]) * powers_for(len(prefix))[2][starts]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint8)


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (a run of bytes not marked in ``between``, ASCII white space), and the words' offsets per document."""
    space = between[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and the words' offsets per document."""
    starts, ends, per_document = word_bounds(data, offsets, between)
    return mixed(range_hashes(prefix_hashes(lower_ascii(data)), starts, ends)), per_document


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and their offsets per document; a shorter document is one run."""
    counts = np.diff(offsets)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(offsets[:-1] - out[:-1], runs) + np.arange(out[-1])
    end = np.repeat(offsets[1:], runs)
    padded = np.concatenate([words, np.zeros(size, U64)])
    total = np.zeros(len(first), U64)
    for k, factor in enumerate(np.random.default_rng(11).integers(0, 1 << 63, size, dtype=U64) * U64(2) + U64(1)):
        total += np.where(first + k < end, padded[first + k], U64(0)) * factor
    return mixed(total), out
