import pytest

from seedtopic.llm.quality import score_quality, train_quality_model
from tests.llm.conftest import prose


def junk(seed, words):
    """Made-up junk text: shouted words with stray symbols."""
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(k, prose(k, 30 + k % 90), 1) for k in range(300)] + [(1000 + k, junk(k, 30 + k % 90), 0) for k in range(100)]
    rows += [(2000, None, 1), (2001, "", 1), (2002, "no label", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_tells_unseen_junk_from_prose(table, labelled, odd_rows):
    model = train_quality_model(labelled)
    rows = [(k, prose(5000 + k, 80)) for k in range(50)] + [(100 + k, junk(5000 + k, 80)) for k in range(50)]
    found = {r.doc_id: r.score for r in score_quality(table(rows), model).select("doc.doc_id", "score").collect()}
    assert all(found[k] > 0.7 > found[100 + k] for k in range(50))
    odd = score_quality(table(odd_rows), model).collect()
    assert len(odd) == len(odd_rows)
    assert all(0 <= r.score <= 1 for r in odd)


def test_training_bound_and_repeatability(labelled):
    once, again = train_quality_model(labelled, most=50), train_quality_model(labelled.repartition(5), most=50)
    assert (once.row_score == again.row_score).all()


def test_no_labels_and_no_rows(table, labelled):
    model = train_quality_model(labelled.where("quality > 1"))
    assert [r.score for r in score_quality(table([(1, "text")]), model).collect()] == [0.5]
    assert score_quality(table([]), model).count() == 0
