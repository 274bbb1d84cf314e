import corpus_pipeline


def test_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    assert before > 100
    assert corpus_pipeline.run(spark, folder).count() == before
