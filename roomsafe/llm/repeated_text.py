"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes holds an anchor: of the shorter byte runs inside it, the one with the least
hash.  Equal strings have equal anchors at the same place, so only strings around equal anchors need comparing.
All strings that share one anchor make up a piece of text.  A piece that occurs twice repeats as a whole; one
whose anchor occurs elsewhere in other surroundings is compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsafe.llm.text_arrays import U64, mixed, prefix_hashes, range_hashes, text_slices
from roomsafe.session import cut_lineage

GROUP_PIECES = 10_000
SLICE = 1 << 18
TEXT_KEYS = ["text_a", "text_b"]


def pieces_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last start of each piece's strings, and the hashes of its anchor and of its bytes."""
    run = max(1, length // 3)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none.view(U64), none.view(U64)
    prefix, at = prefix_hashes(data), np.arange(len(data) - run + 1)
    hashes = mixed(range_hashes(prefix, at, at + run))
    # The least hash over all runs of a string, with its place in the low bits: the first of equal ones.
    low = U64(0xFFFFFFFF)
    least, reach, runs, strings = (hashes & ~low) | at.astype(U64), 1, length - run + 1, len(data) - length + 1
    while 2 * reach <= runs:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:strings], least[runs - reach : runs - reach + strings])
    starts = np.flatnonzero(np.arange(strings) + length <= np.repeat(offsets[1:], np.diff(offsets))[:strings])
    if not len(starts):
        return none, none, none.view(U64), none.view(U64)
    anchor = (least[starts] & low).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)]))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    return first, last, hashes[anchor[new]], mixed(range_hashes(prefix, first, last + length))


def text_pieces(texts: DataFrame, length: int) -> DataFrame:
    """The pieces of every text: its keys, first and last (starts of strings), anchor and piece (hashes)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(2), SLICE):
                first, last, anchor, piece = pieces_of(data, offsets, length)
                of = np.searchsorted(offsets, first, "right") - 1
                keys = [batch.column(k).take(pa.array(row + of)) for k in range(2)]
                numbers = [pa.array(x, pa.int32()) for x in (first - offsets[of], last - offsets[of])]
                yield pa.RecordBatch.from_arrays([*keys, *numbers, pa.array(anchor.view(np.int64)), pa.array(piece.view(np.int64))],
                                                 [*TEXT_KEYS, "first", "last", "anchor", "piece"])

    return texts.mapInArrow(cut, "text_a long, text_b long, first int, last int, anchor long, piece long")


def string_hashes(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the row, and hash of every string of ``length`` bytes in a binary column."""
    sizes = np.array([len(x.as_buffer()) for x in column], np.int64)
    prefix = prefix_hashes(np.frombuffer(b"".join(x.as_py() for x in column), np.uint8))
    count = np.maximum(sizes - length + 1, 0)
    row = np.repeat(np.arange(len(sizes)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(np.cumsum(sizes) - sizes, count) + place
    return row, place, mixed(range_hashes(prefix, start, start + length))


def compare_groups(groups: DataFrame, length: int) -> DataFrame:
    """Starts of repeated strings, as ranges, from all pieces around one anchor (``pieces``, a list with their bytes)."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, held = batch.column(0).offsets.to_numpy(), batch.column(0).values
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                pieces = held.slice(a, b - a)
                row, place, hashes = string_hashes(pieces.field(3), length)
                _, at, times = np.unique(hashes, return_inverse=True, return_counts=True)
                again = np.flatnonzero(times[at] > 1)
                new = np.concatenate([[True], (np.diff(again) != 1) | (np.diff(row[again]) != 0)])[: len(again)]
                begin = again[new]
                end = again[np.append(np.flatnonzero(new)[1:], len(again)) - 1] if len(again) else again
                of = pa.array(row[begin])
                first = pieces.field(2).to_numpy()[row[begin]]
                yield pa.RecordBatch.from_arrays([pieces.field(0).take(of), pieces.field(1).take(of), pa.array(first + place[begin], pa.int32()),
                                                  pa.array(first + place[end], pa.int32())], [*TEXT_KEYS, "first", "last"])

    return groups.select("pieces").mapInArrow(compared, "text_a long, text_b long, first int, last int")


def compare_strings(pieces: DataFrame, length: int) -> DataFrame:
    """The same as ``compare_groups`` for anchors with too many pieces for one task: one row per string, counted by Spark."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                row, place, hashes = string_hashes(rows.column(3), length)
                start = pa.array(rows.column(2).to_numpy()[row] + place, pa.int32())
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(row)), rows.column(1).take(pa.array(row)), start, pa.array(hashes.view(np.int64))],
                                                 [*TEXT_KEYS, "first", "string"])

    strings = pieces.select(*TEXT_KEYS, "first", "bytes").mapInArrow(spread, "text_a long, text_b long, first int, string long")
    again = strings.groupBy("string").agg(F.count("*").alias("times")).where("times > 1")
    return strings.join(again, "string", "left_semi").select(*TEXT_KEYS, "first", F.col("first").alias("last"))


def with_text_keys(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"))


def repeated_ranges(documents: DataFrame, length: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Per text (its keys) the ranges of starts of strings that also start elsewhere; ranges may overlap."""
    texts = with_text_keys(documents)
    pieces = text_pieces(texts.select(*TEXT_KEYS, "text"), length)
    shared = pieces.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    near = cut_lineage(pieces.join(shared, "anchor"))
    place = ["text_a", "text_b", "first", "last"]
    kinds = near.groupBy("anchor", "piece").agg(F.count("*").alias("times"), F.min(F.struct(*place)).alias("at"))
    whole = near.join(kinds.where("times > 1").select("anchor", "piece"), ["anchor", "piece"], "left_semi").select(*place).distinct()
    counted = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("times").alias("least")).where("kinds > 1 AND least = 1")
    unsettled = kinds.join(counted, "anchor").select("anchor", "kinds", "at.*")
    per_text = unsettled.groupBy(*TEXT_KEYS).agg(F.collect_list(F.struct("anchor", "kinds", "first", "last")).alias("p"))
    held = texts.select(*TEXT_KEYS, "text").join(per_text, TEXT_KEYS).dropDuplicates(TEXT_KEYS).select(*TEXT_KEYS, "text", F.explode("p").alias("p"))
    cut = F.substring(F.col("text").cast("binary"), F.col("p.first") + 1, F.col("p.last") - F.col("p.first") + length)
    compared = cut_lineage(held.select(*TEXT_KEYS, "p.anchor", "p.kinds", "p.first", cut.alias("bytes")))
    few = compared.where(F.col("kinds") <= group_pieces).groupBy("anchor").agg(F.collect_list(F.struct(*TEXT_KEYS, "first", "bytes")).alias("pieces"))
    return whole.unionByName(compare_groups(few, length)).unionByName(compare_strings(compared.where(F.col("kinds") > group_pieces), length))


def remove_repeats(documents: DataFrame, length: int = 400, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Every row without the bytes covered by a string of ``length`` bytes that also starts anywhere else.

    Returns doc_id, n_bytes, removed (the maximal removed runs, as offsets first and last in bytes, last excluded) and
    kept (the other bytes, which may cut a character in two).  Texts are UTF-8 bytes, null ones empty; strings don't
    go over from one document to the next, may repeat within one, may overlap, and are judged on the input.
    Equal texts are repeats of each other, also under one doc_id; texts under ``length`` bytes are kept whole.
    """
    ranges = repeated_ranges(documents, length, group_pieces).groupBy(*TEXT_KEYS).agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                rows = batch.slice(first, 200)
                out = []
                for doc_id, text, ranges in zip(rows.column(0).to_pylist(), rows.column(1), rows.column(2)):
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    edges = np.zeros(len(data) + 1, np.int64)
                    if ranges.is_valid:
                        np.add.at(edges, ranges.values.field(0).to_numpy(), 1)
                        np.add.at(edges, ranges.values.field(1).to_numpy() + length, -1)
                    covered = np.cumsum(edges[:-1]) > 0
                    turns = np.flatnonzero(np.diff(np.concatenate([[0], covered.view(np.int8), [0]])))
                    spans = [{"first": a, "last": b} for a, b in turns.reshape(-1, 2).tolist()]
                    out.append({"doc_id": doc_id, "n_bytes": len(data), "removed": spans, "kept": data[~covered].tobytes()})
                yield pa.RecordBatch.from_pylist(out, RESULT)

    joined = with_text_keys(documents).join(ranges, TEXT_KEYS, "left").select("doc_id", F.col("text").cast("binary"), "ranges")
    return joined.mapInArrow(removed, "doc_id long, n_bytes long, removed array<struct<first:long,last:long>>, kept binary")


RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("kept", pa.binary())])


def removal_digests(result: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of the result of ``remove_repeats``."""
    gone: Column = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["last"] - x["first"])
    return result.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
