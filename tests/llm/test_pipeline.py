import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    shards = corpus_pipeline.run(spark, folder)
    assert shards.columns == [*docs.columns, "shard", "slot"]
    assert shards.select("doc_id").distinct().count() > 0.6 * docs.select("doc_id").distinct().count()


def test_documents_that_count_as_toxic_are_dropped(spark, data_root, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "learn_toxicity", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "toxicity", lambda model, text: F.coalesce(text.try_cast("double"), F.lit(0.9)))
    docs = spark.createDataFrame([(1, "0.2"), (2, "0.4"), (3, "0.6"), (4, None), (5, "")], "doc_id long, text string")  # texts made up as their own scores
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, f"{data_root}/sf0.001").collect()} == {1, 4, 5}


def test_stages_take_empty_tables(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_root}/sf0.001").count() == 0
