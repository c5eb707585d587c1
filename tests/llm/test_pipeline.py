"""The corpus pipeline on made-up documents with odd rows and columns of clashing names."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_all_columns(spark, scratch):
    rnd = random.Random(1)

    def text(n):
        return " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))

    item, page = text(30), text(200)
    docs = [(i, text(120), "ab"[i % 2]) for i in range(40)]
    docs += [(100, page, "a"), (101, page, "b"), (102, page + " end", "a"), (103, text(50) + " " + item + " " + text(50), "a")]
    docs += [(104, None, None), (105, "", "a"), (106, text(5000), None)]
    rows = [(i, t, "en", s, len(t or ""), 1, "x", 2) for i, t, s in docs]
    schema = "doc_id long, text string, lang string, source string, n_chars long, taken int, repeats string, size int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(i, 1, i % 2) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").where("toxic = 0").write.parquet(f"{scratch}/labels.parquet")
    mixed = corpus_pipeline.run(spark, scratch)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "taken", "repeats"]
    got = {r.doc_id: r for r in mixed.collect()}
    assert 103 not in got and len({100, 101, 102} & got.keys()) <= 1
    assert all(r.taken > 0 and r.repeats >= 1 and r["size"] == 2 for r in got.values())
    assert len(got.keys() & set(range(40))) > 30
