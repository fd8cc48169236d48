"""The whole pipeline on made-up documents: each stage's decisions reach the packed sequences."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path, monkeypatch):
    rng = random.Random(6)
    words = [f"word{i}" for i in range(900)]
    rows = [" ".join(rng.choices(words, k=rng.randint(40, 200))) for _ in range(300)]
    rows = [f"{text} mudface" if i % 5 == 0 else text for i, text in enumerate(rows)]  # a made-up insult
    passage = " ".join(rng.choices(words, k=60))
    repetitive, near_copy, repeats_passage, empty = 300, 301, 303, 304
    rows += ["again and " * 40, rows[2].replace(rows[2].split()[20], "changed"), 
             f"{' '.join(rng.choices(words, k=90))} {passage}", f"{passage} {' '.join(rng.choices(words, k=90))}", None]
    docs = [(i, text, "en", "src", len(text or "")) for i, text in enumerate(rows)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id: r.asDict().get("text") for r in docs.collect()}
        assert name == "best-fit packing" or docs.columns == corpus_pipeline.COLUMNS
    ids = {name: set(rows_) for name, rows_ in kept.items()}
    assert len([i for i in ids["toxicity"] if i % 5 == 0 and i < 300]) <= 15 and len([i for i in ids["toxicity"] if i % 5 and i < 300]) >= 237
    assert ids["toxicity"] - ids["quality rules"] == {repetitive, empty}
    assert ids["quality rules"] - ids["n-gram Jaccard join"] == {near_copy}
    assert ids["best-fit packing"] == ids["substring dedup"] == ids["n-gram Jaccard join"]
    assert passage in kept["n-gram Jaccard join"][repeats_passage] and passage not in kept["substring dedup"][repeats_passage]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    # made-up texts under repeated, reused and missing ids
    rng = random.Random(9)
    a, b, c, d, e, f = (" ".join(f"word{rng.randrange(900)}" for _ in range(100)) for _ in range(6))
    rows = [(1, a), (1, a), (2, f"{a} more"),  # a repeated row and a near copy
            (3, b), (7, f"{b} more"), (7, c),  # the second id also stands for a text of its own
            (None, d), (None, f"{d} more"), (9, f"{d} again"),  # near copies without an id
            (None, e), (None, e), (None, f)]  # no id at all
    docs = spark.createDataFrame([(i, text, "en", "src", len(text)) for i, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long").repartition(4)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == corpus_pipeline.COLUMNS
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == sorted([(1, a), (3, b), (7, c), (9, f"{d} again"), (0, e), (0, f)])
