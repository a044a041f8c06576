import pytest
from pyspark.sql import types as T

#: Documents as stored, with a column named like an operator's result.
SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("score", T.StringType())])


@pytest.fixture
def documents(spark):
    """A table of documents from their texts, numbered from 0, or from pairs of id and text."""
    def make(rows):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "x") for i, t in pairs], SCHEMA)
    return make
