import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, sf0001)
        assert after.columns == docs.columns, name
        before = spark.createDataFrame(after.collect(), docs.schema)
        assert 0 < before.count() <= docs.count()
    assert corpus_pipeline.run(spark, sf0001).count() == before.count()
