"""The corpus pipeline on a small made-up corpus: each stage's decisions take effect."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(1)
    line = lambda n=40: " ".join("".join(rng.choice(["ka", "ri", "mo", "tu", "sen"]) for _ in range(rng.randrange(1, 5))) for _ in range(n))
    common, item, base = line(), line(20), line(300)
    texts = {1: f"{line()}\n{common}", 2: f"{line()}\n{common}", 3: f"{base[:400]}\n{base[400:]}", 4: f"{base[:900]}\n{base[900:]} {line(9)}", 5: f"{line()}\n{item}\n{line()}",
             6: None, 7: "12 34", 8: line(3000), 9: common}
    texts |= {i: line() for i in range(10, 40)}
    (spark.createDataFrame([(i, t, "aa", "s", 5) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{tmp_path}/documents.parquet"))
    spark.createDataFrame([(1, item), (2, line(30)), (None, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen[name] = {r.doc_id for r in docs.collect()}
    assert set(texts) - seen["language"] == {6, 7}
    assert seen["language"] - seen["lines"] == {9}
    assert {r.doc_id: r.text for r in docs.collect()}[2] == texts[2].split("\n")[0]
    assert seen["lines"] - seen["near-duplicates"] == {4}
    assert seen["near-duplicates"] - seen["benchmarks"] == {5}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == seen["benchmarks"]
