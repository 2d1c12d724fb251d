"""Every stage of the corpus pipeline on one table with odd rows. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "river stone cloud window garden letter market silver winter bridge candle forest harbour island jacket kettle".split()


def test_stages_keep_clean_documents_and_their_columns(spark, scratch):
    rng = random.Random(8)
    text = lambda n=80: " ".join(rng.choices(WORDS, k=n))
    question, copied = text(40), text()
    texts = [text() for _ in range(60)]
    texts[10] = texts[11] = texts[12] = copied
    texts[13] = copied + " and more"
    texts[20] = question + " " + text(10)
    texts[21], texts[22], texts[23] = None, "", text(20_000)
    toxic = range(30, 60, 2)
    for i in toxic:
        texts[i] += " you moronic fool"
    schema = "doc_id long, text string, source string, copy string, row int"
    docs = spark.createDataFrame([(i, t, None if i == 5 else f"s{i % 3}", "x", 1) for i, t in enumerate(texts)], schema)
    spark.createDataFrame([(i, int(i in toxic)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left = set(range(60)) - set(toxic)
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:3], [set(), {11, 12, 13}, {20}]):
        docs = stage(spark, docs, scratch)
        left -= gone
        assert {r.doc_id for r in docs.collect()} == left, name
        assert docs.columns == ["doc_id", "text", "source", "copy", "row"]
    mixed = corpus_pipeline.mix(spark, docs, scratch)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= left
    sharded = corpus_pipeline.shard(spark, mixed, scratch)
    assert sharded.count() == mixed.count() and {r.shard for r in sharded.collect()} <= set(range(16))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0
