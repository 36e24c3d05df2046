"""The corpus pipeline end to end on documents made up for the test."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    draw = random.Random(9)
    text = lambda n=60: " ".join("".join(draw.choice("abcdefghijkl") for _ in range(5)) for _ in range(n)) + "."
    item = text(30)
    clean = {n: text() for n in range(0, 200)}
    junk = {n: text().replace(" ", "!! ### ") for n in range(200, 300)}
    copies = {n: clean[n - 300] + " one more" for n in range(300, 320)}
    leaks = {n: f"{text()} {item} {text()}" for n in range(400, 410)}
    rows = [(n, t, "en", f"src{n % 2}", len(t)) for n, t in (clean | junk | copies | leaks).items()] + [(7, clean[7], "en", "src1", 1), (None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, int(n < 200)) for n in [*range(0, 200, 2), *range(200, 300, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/out{n}")
        columns, docs = docs.columns, spark.read.parquet(f"{tmp_path}/out{n}")
        assert docs.columns[: len(columns)] == columns
        seen.append([r.doc_id for r in docs.collect() if r.doc_id is not None])
    good, distinct, unseen, mixed, sharded = seen
    assert set(good) == set(clean) | set(copies) | set(leaks)
    assert sorted(distinct) == sorted(set(clean) | set(leaks))
    assert sorted(unseen) == sorted(clean)
    assert set(mixed) <= set(unseen) and sorted(sharded) == sorted(mixed) and docs.where("shard IS NULL").count() == 0
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect() if r.doc_id is not None) == sorted(sharded)


def test_rows_that_share_a_doc_id_or_have_none_are_told_apart(spark, tmp_path):
    draw = random.Random(10)
    text = lambda n=60: " ".join("".join(draw.choice("abcdefghijkl") for _ in range(5)) for _ in range(n))
    item, clean, other, copied, unnamed = text(30), text(), text(), text(), text()
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaking = [(1, f"{text()} {item}"), (None, f"{item} {text()}")]
    copies = [(3, f"{copied} more"), (None, f"{copied} again"), (None, f"{unnamed} again"), (None, unnamed)]
    keep = [(1, clean), (2, copied), (3, other), (None, text())]
    docs = spark.createDataFrame([*leaking, *copies, *keep], "doc_id long, text string")
    distinct = corpus_pipeline.distinct_documents(spark, docs, str(tmp_path)).collect()
    assert len(distinct) == len(leaking) + len(keep) + 1 and set(leaking) | set(keep) <= {tuple(r) for r in distinct}
    tied = [(1, clean, source, "en") for source in ("b", "a", "c")]
    for rows in (tied, tied[::-1]):
        given = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
        assert [tuple(r) for r in corpus_pipeline.distinct_documents(spark, given, str(tmp_path)).collect()] == [tied[1]]
    unseen = corpus_pipeline.unseen_documents(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in unseen} == {*copies, *keep}
