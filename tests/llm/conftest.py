import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, source string, kept string, row string, size int"


@pytest.fixture(scope="module")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source), with further columns whose names operators use themselves."""
    def make(rows):
        rows = [(*x, "a")[:3] for x in rows]
        return spark.createDataFrame([(i, t, s, "own", "own", 7) for i, t, s in rows], SCHEMA)

    return make


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture
def rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", F.col("source"))
    return [tuple(x) for x in docs.collect()]
