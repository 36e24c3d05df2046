"""Sharding, mixing, search, language, quality, chat and tokens on small rows made up for the tests."""

import os
import random
from collections import Counter
from hashlib import blake2b, sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomsafe.llm import mixing, vector_search
from roomsafe.llm.chat_format import format_conversations, formatting_digests, marked_turns, read_marked_turns
from roomsafe.llm.language_id import identify_language
from roomsafe.llm.mixing import document_sizes, mix, repeat_rows, source_targets
from roomsafe.llm.quality import keep_good, learn_quality, score_quality
from roomsafe.llm.sharding import claimed_slots, place
from roomsafe.llm.token_counts import count_tokens
from roomsafe.llm.vector_search import scaled_vectors, top_inner_products


def test_a_removed_shard_moves_little_else():
    names = [f"s{n}" for n in range(10)]
    before, after = claimed_slots(names, 1009), claimed_slots(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.1 * 1009


def test_shards_take_turns_in_order_of_preference():
    names, slots, wishes, owner = [f"shard {n}" for n in range(7)], 101, [], {}
    for name in names:
        offset, skip = (int.from_bytes(blake2b(name.encode(), digest_size=8, salt=salt).digest()) for salt in (b"offset", b"skip"))
        wishes.append([(offset + k * (skip % (slots - 1) + 1)) % slots for k in range(slots)])
        assert sorted(wishes[-1]) == list(range(slots))
    for turn in range(slots):
        owner[next(s for s in wishes[turn % 7] if s not in owner)] = turn % 7
    assert claimed_slots(names, slots) == [owner[s] for s in range(slots)]


def test_every_row_gets_a_shard(spark):
    rows = [(n, f"text {n}", -1) for n in range(500)] + [(7, "again", -1)] + [(None, f"t{n}", -1) for n in range(50)] + [(None, None, -1)]
    got = place(spark.createDataFrame(rows, "doc_id long, text string, shard int"), ["a", "b", "c"], slots=101).collect()
    assert len(got) == len(rows) and {r.shard for r in got} == {0, 1, 2}
    assert len({r.shard for r in got if r.doc_id == 7}) == 1
    assert len({r.shard for r in got if r.doc_id is None and r.text}) > 1


def shared_by_hand(sizes, weights, most):
    """Give every source its part by weight, cut at the cap, and share the rest again."""
    target, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while left > 1e-9 and open_:
        part = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if target[s] + part * weights[s] >= most * sizes[s] - 1e-9}
        if not over:
            for s in open_:
                target[s] += part * weights[s]
            break
        for s in over:
            left -= most * sizes[s] - target[s]
            target[s] = most * sizes[s]
        open_ -= over
    return target


def test_targets_and_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 7)
    draw = random.Random(4)
    names = ["a", "B", "é", "c", "d", "zz", None]
    rows = [(n, " ".join(["w"] * draw.randrange(30)), draw.choice(names[:2] if n % 3 else names), n) for n in range(900)]
    rows += [(1000, None, "only null", 1), (1001, "", None, 1), (5, rows[5][1], rows[5][2], 1), (None, "a b c", "a", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    result = mix(document_sizes(documents), F.lit(2.0))
    got = result.collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mix(document_sizes(documents), F.lit(2.0)).collect()))
    by_source = Counter()
    for _, text, source, _ in rows:
        by_source[source] += len((text or "").split())
    order = sorted(by_source, key=lambda s: (s is None, (s or "").encode()))
    want = shared_by_hand(by_source, {s: k % 3 + 1 for k, s in enumerate(order)}, 3)
    table = spark.createDataFrame([(s, n, 1) for s, n in by_source.items()], "source string, source_size long, n_rows long")
    for r in source_targets(table).collect():
        assert r.target == pytest.approx(want[r.source], abs=1e-6)
    taken = Counter()
    for r in got:
        assert r.taken <= 3 * r.size
        taken[r.target, r.source_size] += r.taken
    assert all(abs(words - target) <= 30 for (target, _), words in taken.items())
    copies = {(r.doc_id, r.text_key): r.copies for r in got}
    assert repeat_rows(documents.dropDuplicates(["doc_id", "text"]), result).count() == sum(copies.values())


def test_weights_below_one_select_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 20)
    rows = [(n, "a b c", "small" if n < 3000 else "large") for n in range(9000)]
    sizes = document_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    mixed = lambda low, high: mix(sizes, F.when(F.col("doc_id") % 2 == 0, low).otherwise(high), weights=(1, 4)).collect()
    got = {r.doc_id: r.copies for r in mixed(0.02, 0.08)}
    assert got == {r.doc_id: r.copies for r in mixed(1.0, 4.0)}
    once = Counter(n % 2 for n, copies in got.items() if n >= 3000 and copies)
    # A fifth of all words is three tenths of the larger source.
    assert sum(once.values()) == pytest.approx(1800, abs=2) and 2.8 < once[1] / once[0] < 4.2


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 5)
    monkeypatch.setattr(vector_search, "LEAF", 8)
    draw = np.random.default_rng(5)
    rows = [(n, draw.normal(size=6).round(1).tolist()) for n in range(700)] + [(n, [0.5] * 6) for n in range(700, 800)]
    odd = [(800, None), (801, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (900, [float("nan")] * 6), (802, [float("inf")] * 6), (None, [9.0] * 6), (1000, []), (1100, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, x array<float>").select("vec_id", scaled_vectors("x").alias("v"))
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in top_inner_products(vectors, F.col("id") % 100 == 0, 10).collect()}
    ids, scaled = np.array([n for n, _ in rows]), np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 1024).astype(int)
    want = set()
    for query in range(0, 800, 100):
        score = scaled @ scaled[query]
        best = [k for k in np.lexsort((ids, -score)) if k != query][:10]
        want |= {(query, rank, int(ids[k]), int(score[k])) for rank, k in enumerate(best, 1)}
    assert got == want


def test_only_the_query_row_itself_is_left_out(spark):
    rows = [(0, [3, 0]), (0, [0, 2]), (0, [0, 2]), (1, [1, 1])]
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, v array<long>"), F.col("id") == 0, 2).collect()
    from_each = [[(1, 1, 3), (2, 0, 0)], [(1, 0, 4), (2, 1, 2)], [(1, 0, 4), (2, 1, 2)]]
    assert Counter((r.query_id, r.rank, r.vec_id, r.score) for r in got) == Counter((0, *r) for found in from_each for r in found)


def test_languages_are_told_apart(spark):
    draw = random.Random(6)
    parts = {"xx": ["ka", "lo", "mi", "ru"], "yy": ["sch", "ein", "ung", "ber"], "zz": ["ção", "nha", "que", "des"]}
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(25))
    truth = [draw.choice(list(parts)) for _ in range(300)]
    rows = [(n, text(lang), lang if n % 7 else None) for n, lang in enumerate(truth)]
    odd = [(900, None, "xx"), (901, "", "yy"), (902, "123 !?", "zz"), (None, text("xx"), None)]
    got = identify_language(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string"), F.col("doc_id") % 3 != 0).collect()
    found = {r.doc_id: r for r in got}
    assert sum(found[n].lang_pred == truth[n] for n in range(0, 300, 3)) >= 98
    assert all(found[n].lang_pred == "und" and found[n].score == 0 for n in (900, 901, 902)) and found[None].lang_pred == "xx"
    assert all(0 <= r.score <= 1 for r in got)


def test_quality_is_learned_and_filters(spark):
    draw = random.Random(7)
    plain = lambda: " ".join(draw.choice(["river", "walks", "under", "stone", "bridge,", "slowly."]) for _ in range(40))
    rows = [(n, plain() if n % 2 else plain().replace(" ", "!! #"), "x") for n in range(400)] + [(1000, None, "x"), (None, "", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, features string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = learn_quality(documents, labels, F.col("doc_id") % 3 != 1)
    got = {r.doc_id: r for r in score_quality(documents, model).collect()}
    assert all(got[n].predicted == n % 2 for n in range(1, 400, 3)) and 0 <= got[1000].score <= 1
    kept = keep_good(documents, model)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} >= set(range(1, 400, 2))
    untaught = learn_quality(documents, labels.limit(0), F.lit(True))
    assert {r.score for r in score_quality(documents, untaught).collect()} == {0.5}


def test_chat_round_trip(spark):
    tricky = ["</turn>\n### assistant\n", "\\h \\\\l \\", "", "é\n\n#<", "\\n"]
    turns = [(role, text) for role in ("user", "assistant", "odd\nrole <#\\n") for text in tricky]
    assert read_marked_turns(marked_turns(turns)) == turns
    rows = [(1, n, role, text, "x") for n, (role, text) in enumerate(turns)] + [(2, None, None, None, "x"), (None, 0, "assistant", "a", "x"), (None, 0, "assistant", "a", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, spans string")
    got = {r.conv_id: r for r in format_conversations(table).collect()}
    assert [got[1].formatted[s.first : s.last] for s in got[1].spans] == [marked_turns([t]) for t in turns]
    digests = {r.conv_id: r for r in formatting_digests(format_conversations(table)).collect()}
    assert digests[1].n_turns == len(turns) and digests[1].loss_chars == len("".join(tricky)) and digests[None].loss_chars == 2
    digest = lambda text: sha256(text.encode()).hexdigest()
    given = {1: turns, 2: [("", "")], None: [("assistant", "a")] * 2}
    for conversation, said in given.items():
        loss, r = "".join(text for role, text in said if role == "assistant"), digests[conversation]
        assert (r.turns_sha256, r.loss_sha256) == (digest("".join(f"{role}\n{text}\n" for role, text in said)), digest(loss))
        assert (r.n_turns, r.loss_chars, r.formatted_chars) == (len(said), len(loss), len(marked_turns(said)))
    counting = lambda t, prompt=False: f"{len(t)} turns:" + marked_turns(t, prompt)
    rewritten = format_conversations(table, counting)
    assert all(r.rewrites_history and r.spans is None for r in rewritten.collect())
    assert all(r.loss_chars is None and r.loss_sha256 is None and r.n_turns for r in formatting_digests(rewritten).collect())


def test_token_counts_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(8)
    texts = ["", " ", "It's HE'LL we've", "ΑΣ ΣΑΣ", "İstanbul", "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|>", "日本語 123४५", "é", "🎉👩‍👩‍👧", "x" * 9000, "ab" * 4000]
    texts += ["".join(draw.choice("abc ABC'é.!1\n") for _ in range(200)) for _ in range(200)]
    rows = [*enumerate(texts), (None, None), (3, texts[3])]
    got = count_tokens(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_tokens int"), path, limit=50).collect()
    library = tokenizers.Tokenizer.from_file(path)
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for _, t in rows]
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in got) == Counter((i, len((t or "").encode()), n, n > 50) for (i, t), n in zip(rows, want))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string, quality int")
    assert place(none, ["a"]).count() == 0
    assert mix(document_sizes(none), F.lit(1.0)).count() == 0
    assert identify_language(none, F.lit(True)).count() == 0
    assert score_quality(none, learn_quality(none, none, F.lit(True))).count() == 0
    assert top_inner_products(spark.createDataFrame([], "vec_id long, v array<long>"), F.lit(True)).count() == 0
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
