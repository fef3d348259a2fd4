import os

import pytest

from tests.conftest import data_root

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_on_odd_tables(spark):
    data_dir = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == list(pipeline.COLUMNS)
    assert 500 < docs.select("doc_id").distinct().count() <= 1000
    assert pipeline.encode(spark, docs.limit(0), data_dir).count() == 0
