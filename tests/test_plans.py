"""Shape of the physical plans: pushed filters, no Python in the text path,
limits ahead of shuffles, no cartesian products and no shuffle when scoring."""

import pytest

from seedtopic.plans import corpus, judgments, labels, snapshots, topics, vectors


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def test_text_path_is_native_and_pushed_down(spark, sf001):
    p = plan(corpus.training_tokens(spark, sf001))
    assert not any(n in p for n in PYTHON_NODES)
    assert "PushedFilters: [IsNotNull(body), Not(In(body, [[deleted],[removed]]))]" in p
    assert "ReadSchema: struct<comment_id:string,body:string,retrieved_on:timestamp>" in p


def test_community_filter_reaches_the_scan(spark, sf001):
    p = plan(corpus.prepare_scoring_corpus(spark, sf001))
    assert "PushedFilters: [IsNotNull(body), Not(In(body, [[deleted],[removed]])), In(subreddit, [Music,gaming," in p


@pytest.mark.parametrize("job", [corpus.top_tokens_per_topic, vectors.nearest_words, topics.top_comments_per_topic])
def test_top_k_limits_before_the_shuffle(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize(
    "job",
    [
        vectors.nearest_words,
        vectors.seed_similarity_matrix,
        vectors.keyword_overlap,
        labels.score_with_centroids,
        judgments.judgment_weighted_metrics,
        judgments.judgment_indexed_accuracy,
        topics.evaluate_comment_topics,
        snapshots.current_comments,
    ],
)
def test_no_cartesian_products(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_embedding_does_not_shuffle_by_key(spark, sf001):
    p = plan(vectors.embed_comments(spark, sf001))
    assert "hashpartitioning" not in p


def test_scoring_does_not_shuffle_by_key(spark, sf001):
    m = topics.TopicModels(spark, sf001)
    p = plan(m.score(m.comments()))
    assert "hashpartitioning" not in p
    assert not any(n in p for n in ("BatchEvalPython", "ArrowEvalPython"))


def test_quality_report_shuffles_once_on_the_comment(spark, sf001):
    p = plan(corpus.comment_quality_report(spark, sf001))
    assert "hashpartitioning(comment_id" in p
