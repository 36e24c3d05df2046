"""SimHash groups against a comparison of all pairs, on small texts made up for the tests."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from roomsafe.llm import simhash_dedup
from roomsafe.llm.simhash_dedup import hex_digits, near_links, planted, shared_bits, simhash_groups, within


def fingerprint_by_hand(text, words=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    found = [w for w in lowered.split(" ") if w]
    if not found:
        return 0
    runs = [" ".join(found[k : k + words]) for k in range(max(1, len(found) - words + 1))]
    hashes = [xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components_by_hand(marks, radius=3):
    """Smallest id reachable from each id over pairs within the radius."""
    ids = sorted(marks)
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (marks[i] ^ marks[j]).bit_count() <= radius and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_any_two_near_fingerprints_agree_on_a_mask():
    draw = random.Random(1)
    for _ in range(300):
        one = draw.getrandbits(64)
        two = one ^ sum(1 << bit for bit in draw.sample(range(64), 3))
        assert any((one ^ two) & mask == 0 for mask in shared_bits(3))


def test_trees_find_all_pairs_within_the_radius():
    draw = np.random.default_rng(2)
    centres = draw.integers(0, 1 << 63, 6, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 12, (3, 300), dtype=np.uint64)
    values = np.unique(centres[draw.integers(0, 6, 300)] ^ flips[0] ^ flips[1] ^ flips[2])
    roots = np.where(np.arange(len(values)) < 100, 0, 100)
    parent, apart = planted(values, roots)
    edges = np.where(parent < 0, -1, parent * 65 + apart)
    order = np.argsort(edges, kind="stable")
    for start, stop in ((0, 100), (100, len(values))):
        who, node = within(values, order, edges[order], values, np.full(len(values), start), 3)
        want = {(a, b) for a in range(len(values)) for b in range(start, stop) if int(values[a] ^ values[b]).bit_count() <= 3}
        assert len(who) == len(want) and set(zip(who.tolist(), node.tolist())) == want


@pytest.mark.parametrize("shard", [1024, 7])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(simhash_dedup, "SHARD", shard)
    draw = random.Random(3)
    vocabulary = [f"w{n}" for n in range(80)] + ["É", "ß", "Ünd", "日本"]
    texts = []
    for _ in range(25):
        base = [draw.choice(vocabulary) for _ in range(draw.choice([1, 2, 3, 40, 150]))]
        for _ in range(draw.randrange(1, 8)):
            copy = list(base)
            copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(draw.choice([" ", "\n", " \t "]).join(copy).swapcase() if draw.random() < 0.3 else " ".join(copy))
    texts += [None, "", " \n", "a b", texts[0], "word " * 70_000]
    rows = [(7 * n % 1009 + 1, text, "x") for n, text in enumerate(texts)]
    rows += [rows[3], (None, texts[0], "x"), (None, None, None)]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    got = got.select("doc_id", hex_digits(got.fingerprint).alias("digits"), "component_id").collect()
    marks = {i: fingerprint_by_hand(text) for i, text, _ in rows if i is not None}
    want = components_by_hand(marks)
    expected = [(i, f"{fingerprint_by_hand(text):016x}", want.get(i)) for i, text, _ in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert len(set(want.values())) < len(marks)


def test_crowded_buckets_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "SHARD", 16)
    draw = random.Random(5)
    marks = {draw.getrandbits(13) | 0x5A5A << 40 for _ in range(250)}
    links = [tuple(r) for r in near_links(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), 3).collect()]
    least = {m: m for m in marks}
    for _ in marks:
        for u, v in links:
            least[u] = least[v] = min(least[u], least[v])
    assert least == components_by_hand({m: m for m in marks})


def test_an_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
