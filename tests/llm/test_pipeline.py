"""The whole pipeline over a small corpus made up for the test; the key in it is invented too."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, docs, scratch):
    rnd = random.Random(2)
    text = lambda n: " ".join(f"w{rnd.randrange(5000)}" for _ in range(n))
    passage, copied = text(20), text(80)
    rows = [(i, text(60)) for i in range(30)] + [(30, copied), (31, copied), (32, copied + " more"), (33, f"{text(9)} {passage} {text(9)}"),
                                                  (34, text(30) + " password=abcdef123456"), (35, None)]
    docs(rows, extra=["_id"]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, scratch)
        assert kept.dtypes == before.dtypes, name
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert set(texts) == set(range(36)) - {31, 32, 33}
    assert texts[34].endswith(" [secret]") and texts[0] == rows[0][1]
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(texts)
