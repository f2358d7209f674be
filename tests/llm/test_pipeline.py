"""The corpus pipeline as a whole, over odd and empty tables."""

import os

import pytest

import corpus_pipeline
from barflow.llm import exact_dedup, simhash_dedup

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs tokenizer files")


def written(spark, folder, docs):
    """A tables folder with ``docs``, and made-up labels that call half the one-word texts toxic."""
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(3, 1, 1), (4, 1, 0), (7, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_over_odd_documents(spark, docs, tmp_path):
    encoded = corpus_pipeline.run(spark, written(spark, tmp_path, docs)).collect()
    assert encoded
    ids = {r.doc_id for r in docs.collect()}
    assert {r.doc_id for r in encoded} <= ids
    # Only one of the copies, and of the near copies, is left to be mixed.
    unique = simhash_dedup.drop_near_copies(exact_dedup.drop_copies(docs))
    assert len({r.doc_id for r in encoded}) <= unique.count()


def test_pipeline_over_empty_table(spark, no_docs, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, no_docs)).count() == 0


@pytest.mark.parametrize("stage", [corpus_pipeline.without_toxic, corpus_pipeline.encoded])
def test_python_gets_few_texts_at_once(spark, docs, tmp_path, stage):
    tables, key = written(spark, tmp_path, docs), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        stage(spark, docs, tables)
        sizes = spark.range(0, 2500, 1, 1).mapInPandas(lambda batches: (b.head(1).assign(id=len(b)) for b in batches), "id long")
        assert max(r.id for r in sizes.collect()) <= 1000
    finally:
        spark.conf.set(key, before)
