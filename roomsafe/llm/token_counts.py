"""Token counts of whole texts under a byte-pair vocabulary with word ends, merged as numpy arrays.

Texts are split into pre-tokens.  The distinct ones of a batch become one ragged array of symbols; in each
pass every pre-token applies its pair of lowest rank, and pre-tokens without a known pair drop out.  The
symbols left are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOWN_WORDS = 400_000
NO_RANK = np.int64(1 << 40)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(other)) for b in range(256)]


class WordVocabulary:
    """Counts tokens as the vocabulary file defines them; knows the counts of words met before."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            given = json.load(file)
        ids, end = given["model"]["vocab"], given["model"]["end_of_word_suffix"]
        kinds = [n["type"] for n in given["normalizer"]["normalizers"]]
        if given["model"]["type"] != "BPE" or not end or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("a lower-casing byte-pair vocabulary with word ends is needed")
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in given["added_tokens"]))
        self.words = regex.compile(given["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols], np.int64)
        self.last = np.array([ids[s + end] for s in symbols], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in given["model"]["merges"]]
        left, right = (np.array([ids[m[k]] for m in merges], np.int64) for k in (0, 1))
        made = np.array([ids[a + b] for a, b in merges], np.int64)
        pairs = left << 32 | right
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.made = pairs[order], order, made
        used = np.full(max(ids.values()) + 1, NO_RANK)
        for side in (left, right):
            np.minimum.at(used, side, np.arange(len(merges)))
        self.alone = used[made] < np.arange(len(merges))  # a merge whose result may take part in an earlier one
        self.known: dict[str, int] = {}

    def pair_ranks(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each symbol; none at the last symbol of a word."""
        pairs = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        ranks = np.full(len(symbols), NO_RANK)
        ranks[:-1] = np.where((self.pairs[at] == pairs) & ~last[:-1], self.ranks[at], NO_RANK)
        return ranks

    def count_words(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each non-empty pre-token."""
        data = [w.encode("utf-8") for w in words]
        lengths = np.array([len(w) for w in data], np.int64)
        counts, word = np.zeros(len(words), np.int64), np.repeat(np.arange(len(words)), lengths)
        flat = np.frombuffer(b"".join(data), np.uint8)
        last = np.zeros(len(flat), bool)
        last[np.cumsum(lengths) - 1] = True
        symbols = np.where(last, self.last[flat], self.inner[flat])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], last[:-1]]))
            sizes = np.diff(np.append(starts, len(symbols)))
            ranks = self.pair_ranks(symbols, last)
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_RANK
            counts[word[starts[done]]] = sizes[done]
            hit = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & (ranks < NO_RANK))
            if not len(hit):
                break
            run = np.cumsum(np.concatenate([[True], np.diff(hit) > 1])) - 1  # overlapping pairs, such as a-a-a, merge from the left
            first = hit[np.concatenate([[True], np.diff(run) > 0])]
            hit = hit[(hit - first[run]) % 2 == 0]
            new_word = np.concatenate([[True], np.diff(word[hit]) > 0])
            hit = hit[new_word | ~self.alone[ranks[hit]]]
            symbols[hit] = self.made[ranks[hit]]
            last[hit] = last[hit + 1]
            keep = ~np.repeat(done, sizes)
            keep[hit + 1] = False
            symbols, last, word = symbols[keep], last[keep], word[keep]
        return counts

    def count_text(self, text: str) -> tuple[list[str], int]:
        """The pre-tokens of a text, and how many special strings it holds, each being one token."""
        pieces = self.special.split(text)
        if len(pieces) == 1:
            return self.words.findall(normalize("NFC", text).replace("Σ", "σ").lower()), 0
        return [w for p in pieces for w in self.count_text(p)[0]], len(pieces) - 1

    def count(self, texts: list[str | None]) -> list[int]:
        out, known = [], self.known
        found = [self.count_text(t or "") for t in texts]
        new = list({w for words, _ in found for w in words if w not in known})
        known.update(zip(new, self.count_words(new).tolist()))
        for words, special in found:
            out.append(special + sum(map(known.__getitem__, words)))
        if len(known) > KNOWN_WORDS:
            known.clear()
        return out


@cache
def vocabulary(path: str) -> WordVocabulary:
    return WordVocabulary(path)


def count_tokens(documents: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row's whole text.

    ``vocabulary_path`` is read where the session runs and sent to the executors.  Null texts count as empty
    and have no tokens; doc_id may be null or repeated.  Special strings inside a text are one token each.
    """
    documents.sparkSession.sparkContext.addFile(vocabulary_path)
    name = vocabulary_path.rsplit("/", 1)[-1]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(SparkFiles.get(name))
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                counts = pa.array(known.count(rows.column(2).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), counts], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = documents.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), "text")
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
