"""Snapshot, feed, judgment, vector and label jobs against their reference SQL."""

import os

import pytest

from seedtopic.plans import feed, judgments, labels, snapshots, vectors
from tests.oracle import assert_same

CASES = {
    "current_comments": (snapshots.current_comments, snapshots.CURRENT_COMMENTS_SQL),
    "drop_repeated_comments": (snapshots.drop_repeated_comments, snapshots.DISTINCT_SNAPSHOTS_SQL),
    "hourly_topic_volume": (snapshots.hourly_topic_volume, snapshots.HOURLY_VOLUME_SQL),
    "merge_comment_updates": (snapshots.merge_comment_updates, snapshots.MERGED_COMMENTS_SQL),
    "parse_comment_lines": (feed.parse_comment_lines, feed.PARSED_LINES_SQL),
    "quarantine_bad_lines": (feed.quarantine_bad_lines, feed.REJECTED_LINES_SQL),
    "ingest_comment_feed": (feed.ingest_comment_feed, feed.INGESTED_FEED_SQL),
    "judgment_confusion_counts": (judgments.judgment_confusion_counts, judgments.JUDGMENT_CONFUSION_SQL),
    "judgment_weighted_metrics": (judgments.judgment_weighted_metrics, judgments.JUDGMENT_WEIGHTED_METRICS_SQL),
    "judgment_label_accuracy": (judgments.judgment_label_accuracy, judgments.JUDGMENT_LABEL_ACCURACY_SQL),
    "judgment_indexed_accuracy": (judgments.judgment_indexed_accuracy, judgments.JUDGMENT_INDEXED_ACCURACY_SQL),
    "per_topic_agreement": (judgments.per_topic_agreement, judgments.PER_TOPIC_AGREEMENT_SQL),
    "annotator_disagreement": (judgments.annotator_disagreement, judgments.ANNOTATOR_DISAGREEMENT_SQL),
    "per_annotator_agreement": (judgments.per_annotator_agreement, judgments.PER_ANNOTATOR_AGREEMENT_SQL),
    "validate_word_vectors": (vectors.validate_word_vectors, vectors.VECTOR_ISSUES_SQL),
    "check_seed_vocabulary": (vectors.check_seed_vocabulary, vectors.SEED_VOCABULARY_CHECK_SQL),
    "nearest_words": (vectors.nearest_words, vectors.NEAREST_WORDS_SQL),
    "expand_seed_keywords": (vectors.expand_seed_keywords, vectors.SEED_KEYWORDS_SQL),
    "keyword_roundtrip": (vectors.keyword_roundtrip, vectors.SEED_KEYWORDS_SQL),
    "keyword_overlap": (vectors.keyword_overlap, vectors.KEYWORD_OVERLAP_SQL),
    "seed_similarity_matrix": (vectors.seed_similarity_matrix, vectors.SEED_SIMILARITY_SQL),
    "word_vector_roundtrip": (vectors.word_vector_roundtrip, vectors.WORD_VECTORS_SQL),
    "comment_vocabulary_coverage": (vectors.comment_vocabulary_coverage, vectors.VOCABULARY_COVERAGE_SQL),
    "unknown_token_rate_per_topic": (vectors.unknown_token_rate_per_topic, vectors.UNKNOWN_TOKEN_RATE_SQL),
    "zero_vector_comments": (vectors.zero_vector_comments, vectors.ZERO_VECTOR_COMMENTS_SQL),
    "keyword_coverage_per_topic": (vectors.keyword_coverage_per_topic, vectors.KEYWORD_COVERAGE_SQL),
    "topic_label_dictionary": (labels.topic_label_dictionary, labels.LABEL_DICTIONARY_SQL),
    "index_keyword_labels": (labels.index_keyword_labels, labels.INDEXED_KEYWORDS_SQL),
    "score_with_centroids": (labels.score_with_centroids, labels.CENTROID_SCORES_SQL),
    "decode_predicted_topics": (labels.decode_predicted_topics, labels.DECODED_CENTROID_TOPICS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, scale)
    assert_same(job(spark, data_dir), sql, data_dir)
