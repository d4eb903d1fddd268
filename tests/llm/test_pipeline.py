import pytest

import corpus_pipeline
from thermocline.llm.storage import stored


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents.select("doc_id", "text", "source").selectExpr("*", "'xx' lang", "cast(length(text) as bigint) n_chars").write.parquet(f"{folder}/documents.parquet")
    documents.selectExpr("doc_id", "cast(null as int) toxic").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_hand_on_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), "stage")
        assert docs.columns == columns and docs.count() > 0
        assert name == "source mixing" or docs.count() <= before
    assert docs.count() > docs.select("doc_id").distinct().count()  # some documents are taken twice
    assert corpus_pipeline.run(spark, tables).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_accept_no_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
