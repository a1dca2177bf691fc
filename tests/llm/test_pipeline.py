import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_every_stage_takes_odd_rows(spark, folder, odd_rows):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(i, t, None, None, None, "x", "y") for i, t in odd_rows], "doc_id long, text string, lang string, source string, n_chars long, score string, dropped string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, odd, folder)
        assert left.columns == odd.columns
        assert 0 < left.count() <= len(odd_rows)
        assert stage(spark, documents.limit(0), folder).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, odd, folder).where("intact").count() == len(odd_rows)


def test_whole_run(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    done = corpus_pipeline.run(spark, folder)
    assert 0.3 * documents.count() < done.count() < documents.count()
    assert done.where("not intact or n_tokens <> size(token_ids)").count() == 0
