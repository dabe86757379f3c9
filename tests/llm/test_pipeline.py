"""The pipeline from documents to packed sequences on the small tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_pass_their_results_on(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").withColumnsRenamed({}).selectExpr("*", "1 AS n_words", "2 AS quality_score")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_tables).cache()
        assert docs.columns == columns
        after = docs.count()
        assert 0 < after <= before
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


def test_stages_take_empty_and_null_rows(spark, small_tables):
    schema = spark.read.parquet(f"{small_tables}/documents.parquet").schema
    rows = [(None, None, None, None, None), (1, None, None, None, None), (2, "", "en", "s", 0)]
    for docs in (spark.createDataFrame([], schema), spark.createDataFrame(rows, schema)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, small_tables).collect()
