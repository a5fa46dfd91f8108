import corpus_pipeline


def test_each_stage_takes_odd_rows_and_empty_tables(spark, sf_dir, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, sf_dir)
            assert found.count() <= docs.count(), name
            if name != "tokens":
                assert found.columns == docs.columns


def test_run_keeps_clean_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, sf_dir)
    assert found.select("doc_id").distinct().count() == found.count()
    assert 0.6 * docs.count() < found.count() < docs.count()
    assert found.where("n_tokens != size(ids) or n_tokens = 0").count() == 0


def test_python_gets_few_texts_at_once(spark, sf_dir, monkeypatch):
    name, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(name)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("same", lambda spark, docs, folder: seen.append(spark.conf.get(name)) or docs)])
    corpus_pipeline.run(spark, sf_dir)
    assert seen == ["1000"] and spark.conf.get(name) == before
