import os

import corpus_pipeline
from udara.llm import jobs


def test_stages_keep_clean_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = jobs.read(spark, tables, "documents")
    labels = {r["doc_id"]: r["quality"] for r in jobs.read(spark, tables, "labels").collect()}
    good = corpus_pipeline.good_quality(spark, docs, tables)
    assert good.columns == docs.columns
    kept = {r["doc_id"] for r in good.collect()}
    assert all(i in kept for i, q in labels.items() if q == 1) and not any(i in kept for i, q in labels.items() if q == 0)
    packed = corpus_pipeline.run(spark, tables)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} <= kept
