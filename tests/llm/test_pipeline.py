"""The stages one after the other, on a small corpus with every kind of case."""

import corpus_pipeline


def test_stages_take_effect(spark, docs, texts, tmp_path):
    spark.createDataFrame([(1, texts[4][200:400])], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    now = docs
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path))
        assert now.columns == docs.columns
        left.append({r["doc_id"] for r in now.collect()})
    assert {3, 4, 5} <= left[0] and not {0, 10, 11, 12} & left[0]
    assert 7 not in left[1] and 3 in left[1]
    assert 4 not in left[2] and left[3] == left[2]
    ids = corpus_pipeline.STAGES[-1][1](spark, now, str(tmp_path)).collect()
    assert {r["doc_id"] for r in ids} == left[3] and all(r["n_tokens"] == len(r["ids"]) > 0 for r in ids)
