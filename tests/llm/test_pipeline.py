import corpus_pipeline
from tests.conftest import data_dir


def test_stages(spark):
    """Each stage keeps the documents' columns and only removes rows."""
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.written(stage(spark, docs, data_dir("odd")), "test")
        assert after.dtypes == docs.dtypes
        assert 0 < after.count() <= docs.count()
        docs = after
    assert docs.count() < len(texts)
    pieces = corpus_pipeline.packed(spark, docs, data_dir("odd")).collect()
    assert {r["doc_id"] for r in pieces} == {r["doc_id"] for r in docs.collect()} <= set(texts)


def test_run(spark):
    pieces = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert pieces.where("length > 4096 or length < 1").count() == 0 < pieces.count()
