import os

import corpus_pipeline


def test_stages_keep_columns_and_shrink_the_corpus(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, small).cache()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0


def test_odd_rows_pass_every_stage(spark, corpus, small):
    docs = corpus
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small).cache()
        assert docs.count() > 0, name
    assert "ids_crc32" in docs.columns
