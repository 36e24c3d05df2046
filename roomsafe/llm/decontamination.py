"""Benchmark decontamination: finds benchmark items inside documents within a given edit distance.

Texts are sequences of words.  An item is cut into one piece more than the edits it may have, so wherever it occurs at
least one piece stands unedited.  Documents are searched for the pieces, and around each piece found the item is
aligned with the document and their edit distance computed.  No occurrence is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsafe.llm.text_arrays import U64, document_key, powers_for, range_hashes, text_slices, word_hashes
from roomsafe.session import cut_lineage

ITEM_BLOCK, BLOCK_CHARACTERS = 20_000, 10_000_000
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def edits_inside(item: np.ndarray, text: np.ndarray) -> int:
    """Least number of words to insert, delete or replace to turn the item into some part of the text."""
    row, places = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    for k, word in enumerate(item, 1):
        new = np.concatenate([[k], np.minimum(row[:-1] + (text != word), row[1:] + 1)])
        row = np.minimum.accumulate(new - places) + places
    return int(row.min())


def word_prefixes(words: np.ndarray) -> np.ndarray:
    """Running hash of a sequence of words, one entry longer than it, for ``range_hashes``."""
    return np.concatenate([np.zeros(1, U64), np.cumsum(words.astype(U64) * powers_for(len(words) + 1)[1][: len(words)], dtype=U64)])


class PieceIndex:
    """The pieces of all items by their number of words; ``allowed`` has the most edits of each item, fewer than its words."""

    def __init__(self, texts: list[np.ndarray], allowed: list[int]):
        self.lengths, self.allowed, self.pieces = np.array([len(t) for t in texts], np.int64), np.array(allowed, np.int64), []
        count = self.allowed + 1
        item = np.repeat(np.arange(len(texts)), count)
        nth = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        first, last = (k * self.lengths[item] // count[item] for k in (nth, nth + 1))
        begin = (np.cumsum(self.lengths) - self.lengths)[item]
        hashes = range_hashes(word_prefixes(np.concatenate([*texts, np.zeros(0, np.uint32)])), begin + first, begin + last)
        for size in np.unique(last - first).tolist():
            of = np.flatnonzero(last - first == size)
            of = of[np.argsort(hashes[of], kind="stable")]
            bits = max(16, int(len(of) * 32).bit_length())
            seen = np.zeros(1 << bits, bool)
            seen[hashes[of] >> U64(64 - bits)] = True
            self.pieces.append((size, hashes[of], item[of], first[of], seen, U64(64 - bits)))

    def places(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, first word, last word + 1) of every part of a row that can hold an item, each word once per item.

        A part reaches as far around a piece as the rest of its item with all its edits can.
        """
        prefixes, found = word_prefixes(words), [np.zeros((3, 0), np.int64)]
        for size, hashes, item, first, seen, shift in self.pieces:
            starts = np.arange(max(0, len(words) - size + 1))
            own = range_hashes(prefixes, starts, starts + size)
            hit = np.flatnonzero(seen[own >> shift])
            low, high = np.searchsorted(hashes, own[hit]), np.searchsorted(hashes, own[hit], "right")
            many = high - low
            at, start = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum()), np.repeat(hit, many)
            row = np.searchsorted(bounds, start, "right") - 1
            found.append(np.stack([row, item[at], start - first[at]])[:, start + size <= bounds[row + 1]])
        row, item, begin = np.concatenate(found, 1)
        order = np.lexsort((begin, item, row))
        row, item, begin = row[order], item[order], begin[order]
        low = np.maximum(bounds[row], begin - self.allowed[item])
        high = np.minimum(bounds[row + 1], begin + self.lengths[item] + self.allowed[item])
        apart = np.ones(len(row) + 1, bool)
        apart[1:-1] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (low[1:] > high[:-1])
        heads, tails = np.flatnonzero(apart[:-1]), np.flatnonzero(apart[1:])
        return zip(row[heads].tolist(), item[heads].tolist(), low[heads].tolist(), high[tails].tolist())


def item_words(text: str | None) -> np.ndarray:
    """Hashed words of one text, as ``word_arrays`` gives them for many."""
    return word_arrays(pa.array([text], pa.string()))[0][1]


def word_arrays(column: pa.Array) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashed words, offsets of the rows' words) per slice of the texts."""
    return [(first, (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1), bounds)
            for first, offsets, data in text_slices(column) for hashes, bounds in [word_hashes(data, offsets)]]


def plain_words(text: F.Column) -> F.Column:
    """Lower case, with white space for characters that are neither letters nor digits.

    Scripts that put no spaces between words have each character as a word.
    """
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    return F.when(text.rlike(r"[\x{E00}-\x{17FF}\x{2E00}-\x{10FFFF}]"), F.regexp_replace(plain, UNSPACED, " $0 ")).otherwise(plain)


def find_items(documents: DataFrame, items: DataFrame, percent: int = 20, least_words: int = 1) -> DataFrame:
    """(doc_id, item_id, edits) for each item that occurs in a document with few edits.

    ``documents`` has doc_id and text, ``items`` item_id and text.  Case and punctuation don't count.  An item occurs
    where at most ``percent`` (under 100) of its number of words have to be inserted, deleted or replaced; edits is the
    least number.  Every such item is found, whatever its length; items of under ``least_words`` words are not looked for.
    Null item_ids and texts, and texts without a word, are left out.  Rows with the
    same doc_id, null included, give one row per item; doc_id may be a struct.  Items go to all tasks in blocks of
    limited rows and characters, one after another, so neither the driver nor a task ever holds more than one block.
    """
    usable = items.select(F.col("item_id").cast("long").alias("item_id"), F.trim(plain_words(F.col("text"))).alias("text")).dropna().where("text != ''").where(F.size(F.split("text", r"\s+")) >= least_words).distinct()
    size = usable.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("characters")).first()
    blocks = max(1, -(-size.items // ITEM_BLOCK), -(-size.characters // BLOCK_CHARACTERS))
    key, kind = document_key(documents)
    rows = documents.select(key, plain_words(F.col("text")).alias("text")).dropna(subset=["text"])

    def searched(block: int) -> DataFrame:
        held = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        matcher = _matcher([r.item_id for r in held], [item_words(r.text) for r in held], percent)
        part = rows.mapInArrow(matcher, f"doc_id {kind}, item_id long, edits long")
        return cut_lineage(part) if blocks > 1 else part  # lets go of this block's items before the next are read

    found = reduce(DataFrame.unionByName, map(searched, range(blocks)))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def _matcher(ids: list[int], texts: list[np.ndarray], percent: int):
    allowed = [len(text) * percent // 100 for text in texts]

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PieceIndex(texts, allowed)
        for batch in batches:
            out = []
            for first, words, bounds in word_arrays(batch.column(1)):
                whole = None
                for row, n, low, high in index.places(words, bounds):
                    if whole == (row, n):
                        continue
                    edits = edits_inside(texts[n], words[low:high])
                    if edits <= allowed[n]:
                        out.append((first + row, ids[n], edits))
                        whole = whole if edits else (row, n)
            row, item_id, edits = (pa.array([x[k] for x in out], pa.int64()) for k in range(3))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), item_id, edits], ["doc_id", "item_id", "edits"])

    return matched
