"""Corpus jobs against their reference SQL, on the sf0.01 tables and the odd tables."""

import os

import pytest

from seedtopic.plans import corpus
from tests.oracle import assert_same

CASES = {
    "drop_deleted_comments": (corpus.drop_deleted_comments, corpus.USABLE_COMMENTS_SQL),
    "filter_topic_communities": (corpus.filter_topic_communities, corpus.TOPIC_COMMUNITY_COMMENTS_SQL),
    "collapse_newlines": (corpus.collapse_newlines, corpus.COLLAPSED_NEWLINES_SQL),
    "strip_urls": (corpus.strip_urls, corpus.URLS_STRIPPED_SQL),
    "strip_symbols": (corpus.strip_symbols, corpus.SYMBOLS_STRIPPED_SQL),
    "clean_comment_text": (corpus.clean_comment_text, corpus.CLEAN_TEXT_SQL),
    "prepare_scoring_corpus": (corpus.prepare_scoring_corpus, corpus.SCORING_CORPUS_SQL),
    "tokenize_comments": (corpus.tokenize_comments, corpus.COMMENT_TOKENS_SQL),
    "training_tokens": (corpus.training_tokens, corpus.TRAINING_TOKENS_SQL),
    "remove_stop_words": (corpus.remove_stop_words, corpus.STOP_WORDS_REMOVED_SQL),
    "token_occurrences": (corpus.token_occurrences, corpus.TOKEN_OCCURRENCES_SQL),
    "training_token_count": (corpus.training_token_count, corpus.TRAINING_TOKEN_COUNT_SQL),
    "corpus_shape": (corpus.corpus_shape, corpus.CORPUS_SHAPE_SQL),
    "comments_per_topic": (corpus.comments_per_topic, corpus.COMMENTS_PER_TOPIC_SQL),
    "training_vocabulary": (corpus.training_vocabulary, corpus.TRAINING_VOCABULARY_SQL),
    "training_sentences": (corpus.training_sentences, corpus.TRAINING_SENTENCES_SQL),
    "top_tokens_per_topic": (corpus.top_tokens_per_topic, corpus.TOP_TOKENS_PER_TOPIC_SQL),
    "comment_quality_report": (corpus.comment_quality_report, corpus.QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, scale)
    assert_same(job(spark, data_dir), sql, data_dir)
