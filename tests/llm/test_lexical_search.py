"""Ranked search against a score of every document, on small texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from roomsafe.llm import lexical_search
from roomsafe.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in term) for term in TERM.findall(text or "")]


def ranked_by_hand(documents, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n_documents, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item_id, text in {i for i in items if None not in i}:
        found = []
        for doc_id, count in counts:
            if doc_id is None or not count:
                continue
            m, score = 100 - 25 + 25 * count.total() * n_documents // n_terms, 0
            for term in terms(text):
                holding = sum(term in c for _, c in counts)
                weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding + 1)))
                score += weight * (10**9 * count[term] // (1000 * count[term] + 12 * m))
            if score > 0:
                found.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("slots", "items_at_once"), [(1024, 2048), (3, 2)])
def test_ranks_equal_a_score_of_every_document(spark, monkeypatch, slots, items_at_once):
    monkeypatch.setattr(lexical_search, "SLOTS", slots)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", items_at_once)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 50)
    monkeypatch.setattr(lexical_search, "FIRST_SCORED", 4)
    draw = random.Random(6)
    words = [f"w{n}" for n in range(60)] + ["É", "é", "naïve", "日本", "X9", "can't", "semi-", " x"]
    weights = [1 / (n + 1) for n in range(len(words))]
    text = lambda most: draw.choice([" ", "\n", ", ", "_"]).join(draw.choices(words, weights, k=draw.randrange(most)))
    documents = [(n, text(60)) for n in range(400)] + [(900, None), (901, ""), (902, "W1 w1 " * 5000), (7, "w59"), (None, "w59 w58"), (3, "w5 w5")]
    documents += [(1000 + n, documents[5][1]) for n in range(30)]
    items = [(n, text(25) + " w3") for n in range(9)] + [(20, "w59 w59 unseen"), (21, "unseen"), (22, ""), (23, None), (None, "w1"), (20, "w1 w2"), (1, "w7")]
    frames = [spark.createDataFrame([(i, t, -1) for i, t in rows], f"{name} long, text string, score int") for rows, name in ((documents, "doc_id"), (items + items[:3], "item_id"))]
    got = sorted(map(tuple, best_documents(*frames, k=8).collect()))
    assert got == ranked_by_hand(documents, items, 8)


def test_empty_tables(spark):
    documents, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert best_documents(documents, items).collect() == best_documents(documents, one).collect() == []
    assert best_documents(one.withColumnRenamed("item_id", "doc_id"), items).collect() == []
