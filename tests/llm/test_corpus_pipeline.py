import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, *rows):
    return spark.createDataFrame([(doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows], SCHEMA)


def words(name, n):
    return [f"{name}{i}" for i in range(n)]


def test_near_copies_from_80_percent_on_go(spark):
    text = words("w", 104)  # 100 shingles
    near, far = text[:-10] + words("y", 10), text[:-24] + words("z", 24)  # share 90 of 110 and 76 of 124
    got = corpus_pipeline.without_near_copies(spark, documents(spark, (1, " ".join(text)), (2, " ".join(near)), (3, " ".join(far))), "")
    assert sorted(r["doc_id"] for r in got.collect()) == [1, 3]


def test_rows_that_share_an_id_keep_their_text_once(spark, tmp_path):
    one, other, third = (" ".join(words(name, 60)) for name in "abc")
    docs = documents(spark, (1, one), (1, one), (1, one), (1, other), (0, other + " end"), (None, third), (None, third), (2, None))
    near = corpus_pipeline.without_near_copies(spark, docs, "")
    assert sorted(((r["doc_id"], r["text"]) for r in near.collect()), key=str) == sorted([(1, one), (0, other + " end"), (None, third), (2, None)], key=str)
    cut = corpus_pipeline.without_repeated_strings(spark, docs, "").collect()
    assert len(cut) == 8
    assert sorted(r["text"] for r in cut if r["text"]) == sorted([one, other + " end", third])
    assert [r["text"] for r in cut if r["doc_id"] == 2] == [None]
    spark.createDataFrame([(7, one)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmark_items(spark, docs, str(tmp_path)).collect()
    assert sorted((r["text"] or "" for r in clean)) == sorted(["", other, other + " end", third, third])
    assert all(r["n_chars"] == len(r["text"] or "") for r in corpus_pipeline.mixed(spark, docs, "").collect())
    taken = [r["text"] for r in corpus_pipeline.mixed(spark, docs, "").collect()]
    assert {taken.count(text) for text in (one, third)} <= {1, 2}


def test_columns_of_any_name_pass_every_stage(spark, tmp_path):
    # Texts and labels made up for the test: bad ones shout.
    rng = random.Random(5)
    good = lambda: "\n".join(" ".join(rng.choices(["river", "stone", "talk", "green", "walks", "over", "moss"], k=30)) + "." for _ in range(3))
    texts = [good() if i % 3 else good().upper() + "!!" for i in range(90)]
    texts[89], texts[88] = None, ""
    extra = ["row", "copies", "own_id", "taken_id", "copy", "doc", "times", "a.b"]
    rows = [(i, text, "en", f"s{i % 2}", len(text or ""), *[f"{name} {i}" for name in extra]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", `{name}` string" for name in extra))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(88)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(texts[1].split()[5:40]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    whole = {row[0]: row for row in rows}
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns, name
        kept = [tuple(r) for r in got.collect()]
        assert kept and all(row == whole[row[0]] for row in kept), name
        if name == "quality":
            assert sum(row[0] % 3 > 0 for row in kept if row[0] < 88) >= 55 and not [row for row in kept if row[0] < 88 and row[0] % 3 == 0]
        if name == "benchmark_items":
            assert {row[0] for row in kept} == set(range(90)) - {1}
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in result} <= set(rows) and not [r for r in result if r["doc_id"] == 1]


def test_only_characters_broken_by_a_cut_go(spark):
    passage = "é" * 60  # 120 bytes; with another first byte before it, half a character repeats
    docs = documents(spark, (1, "\u00c3" + passage), (2, f"\ufffd\x1a0 a{passage}b \ufffd\x1a1"))
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_repeated_strings(spark, docs, "").collect()}
    assert got[2] == "\ufffd\x1a0 ab \ufffd\x1a1"
    cut = documents(spark, (1, "\u0429" + "x" * 99), (2, "\u0469" + "x" * 99 + "\ufffd"))  # the letters share their second byte
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_repeated_strings(spark, cut, "").collect()}
    assert got[2] == "\ufffd"
