"""Near-duplicates, repeated strings and benchmark items, against brute force on texts made up for the tests."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from roomsafe.llm import decontamination, near_dedup
from roomsafe.llm.decontamination import find_items
from roomsafe.llm.near_dedup import near_duplicates
from roomsafe.llm.repeated_text import remove_repeats, removal_digests

DOCUMENTS = "doc_id long, text string, node string, bucket int"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCUMENTS)


def varied_copies(seed, groups=12, copies=6, words=60):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    rows = []
    for _ in range(groups):
        text = [word() for _ in range(words)]
        for _ in range(copies):
            copy = list(text)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(words)] = word()
            rows.append(" ".join(copy).upper() if draw.random() < 0.2 else "  ".join(copy))
    return rows


def linked_by_hand(rows, words, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    least = [i for i, _ in rows]
    real = [k for k, (i, _) in enumerate(rows) if i is not None and sets[k]]
    links = [(a, b) for a in real for b in real if b < a and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while True:
        before = list(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return Counter((i, len(s), c) for (i, _), s, c in zip(rows, sets, least))


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 4])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    texts = [*varied_copies(1), None, "", " \t ", "one", "One", "two words", "two  words", "é" * 3000, "long " * 30_000]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[0]), (None, None)]
    got = near_duplicates(frame(spark, rows), words=4).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == linked_by_hand(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)
    assert all(r.kept for r in got if r.doc_id is None)


def removed_by_hand(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = Counter()
    for d in data:
        gone = {k + j for k in range(len(d) - length + 1) if seen[d[k : k + length]] > 1 for j in range(length)}
        kept = bytes(x for k, x in enumerate(d) if k not in gone)
        out[len(d), len(gone), sum(k - 1 not in gone for k in gone), sha256(kept).hexdigest()] += 1
    return out


@pytest.mark.parametrize("group_pieces", [10_000, 1])
def test_repeats_equal_brute_force(spark, group_pieces):
    draw = random.Random(2)
    shared = ["".join(draw.choice("abcdefghij") for _ in range(40)) for _ in range(5)]
    noise = lambda: "".join(draw.choice("abcdefghijklmnopqrst") for _ in range(draw.randrange(30)))
    texts = [noise() + draw.choice(shared)[draw.randrange(9) : 40 - draw.randrange(9)] + noise() + draw.choice(shared) for _ in range(60)]
    texts += [None, "", "short", "a" * 200, "ab" * 90, "éè" * 40, texts[0], texts[0]]
    got = removal_digests(remove_repeats(frame(spark, [*enumerate(texts[:-1]), (None, texts[-1])]), 24, group_pieces)).collect()
    assert Counter((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == removed_by_hand(texts, 24)


def test_benchmark_items_are_found_with_edits(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK", 7)
    draw = random.Random(3)
    words = lambda n: ["".join(draw.choice("abcdefghijklmno") for _ in range(5)) for _ in range(n)]
    items = [words(draw.randrange(9, 90)) for _ in range(40)]
    texts, want = [], set()
    for n, item in enumerate(items):
        exact, edited = [*words(50), *item, *words(20)], list(item)
        for _ in range(len(item) // 10):
            edited[draw.randrange(len(edited))] = "changed"
        texts += [" ".join(exact).upper(), ", ".join([*words(7), *edited]), " ".join(words(80))]
        want |= {(3 * n, n), (3 * n + 1, n)}
    benchmark = [*((n, " ".join(i)) for n, i in enumerate(items)), (90, "too short"), (91, None), (None, "x " * 20), (92, "")]
    rows = [*enumerate(texts), (500, None), (501, ""), (None, texts[0])]
    found = find_items(frame(spark, rows), spark.createDataFrame(benchmark, "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert got == want | {(None, 0)}


def edits_by_hand(item, text):
    """Edit distance of the item to the nearest part of the text, by the textbook table."""
    row = [0] * (len(text) + 1)
    for k, word in enumerate(item, 1):
        new = [k]
        for at, other in enumerate(text, 1):
            new.append(min(row[at - 1] + (word != other), row[at] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_items_equal_edit_distances_of_all_pairs(spark):
    """Few different words, so that many documents come close to items without being copies."""
    draw = random.Random(6)
    words = lambda n: draw.choices(["ant", "bee", "cat", "dog", "elk", "fox"], k=n)
    items = [words(draw.randrange(1, 26)) for _ in range(40)]
    near = lambda item: [w for word in item for w in (words(draw.randrange(3)) if draw.random() < 0.2 else [word])]
    texts = [words(draw.randrange(60)) for _ in range(40)] + [words(9) + near(draw.choice(items)) + words(9) for _ in range(60)]
    want = {(n, k): edits_by_hand(item, text) for n, text in enumerate(texts) for k, item in enumerate(items) if text}
    want = {(n, k): edits for (n, k), edits in want.items() if edits <= len(items[k]) // 5}
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = find_items(frame(spark, [(n, " ".join(text)) for n, text in enumerate(texts)]), benchmark).collect()
    assert len({*want.values()}) > 2 and {(r.doc_id, r.item_id): r.edits for r in found} == want


def test_items_of_every_length_are_found_at_the_edit_limit(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghijklmno") for _ in range(5))
    items, rows, want = [], [], {}
    for length in [5, 6, 7, 8, 9, 10, 14, 19, 27, 28, 55, 56, 59, 112, 250]:
        items.append([word() for _ in range(length)])
        for copy in range(20):
            edited, limit = [[w] for w in items[-1]], length // 5
            for k in range(limit):  # evenly spread, which leaves the shortest runs of unedited words
                at = (2 * k + 1) * length // (2 * limit)
                edited[at] = [[word()], [], [edited[at][0], word()]][copy % 3]
            text = [*(word() for _ in range(30)), *sum(edited, []), *(word() for _ in range(30))]
            want[len(rows), len(items) - 1] = limit
            rows.append((len(rows), " ".join(text)))
        over = [word() if k % 4 == 0 else w for k, w in enumerate(items[-1])]
        rows.append((len(rows), " ".join(over)))
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.edits for r in find_items(frame(spark, rows), benchmark).collect()} == want


def test_short_items_and_scripts_without_spaces(spark):
    draw = random.Random(5)
    letters = lambda n: "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(n))
    thai = "".join(chr(draw.randrange(0x0E01, 0x0E2F)) for _ in range(30))
    chinese = letters(40)
    edited = chinese[:10] + letters(2) + chinese[12:30] + chinese[31:]
    items = [(1, "Which colour is it?"), (2, chinese), (3, thai), (4, "Seven"), (5, " ?! ")]
    rows = [(1, "He asked: which colour -- is it, then?"), (2, "which colours is it"), (3, letters(9) + edited + letters(50)),
            (4, f"abc{thai}12"), (5, "seventy"), (6, "six seven, seven"), (7, letters(90)), (8, "")]
    found = find_items(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 1, 0), (3, 2, 3), (4, 3, 0), (6, 4, 0)}
    longer = find_items(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"), least_words=5)
    assert {(r.doc_id, r.item_id) for r in longer.collect()} == {(3, 2), (4, 3)}


def test_blocks_of_items_are_let_go(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK", 2)
    items = [(n, f"item {n} and {n} of the list") for n in range(6)]
    found = find_items(frame(spark, items), spark.createDataFrame(items, "item_id long, text string"))
    assert "MapInArrow" not in found._jdf.queryExecution().toString()
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(n, n) for n in range(6)}


def test_empty_tables(spark):
    none = frame(spark, [])
    assert near_duplicates(none).count() == 0
    assert remove_repeats(none).count() == 0
    assert find_items(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
