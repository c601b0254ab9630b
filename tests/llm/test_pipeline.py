"""The corpus pipeline, stage by stage, on small stored tables and on odd rows."""

import corpus_pipeline
from sensorfield.session import cut_lineage


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, odd), spark, "stage")
        assert docs.dtypes == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.where("offset + length > 2048").count() == 0


def test_whole_run_and_empty_documents(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 100
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs_out = stage(spark, docs, odd)
        assert docs_out.count() == 0
