"""Jobs over the pretrained word-vector table: checks, neighbours, keywords and
text vectors."""

from __future__ import annotations

from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedtopic import workspace
from seedtopic.functions import text as tx
from seedtopic.functions import vectors as vx
from seedtopic.operators import corpus as cp
from seedtopic.operators import embed as em
from seedtopic.operators import neighbours as nb
from seedtopic.plans import corpus as corpus_jobs
from seedtopic.sources import models, tables

DIM = 50
KEYWORDS_PER_SEED = 50
KEYS = ("comment_id", "retrieved_on")


def active_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.topic_seeds(spark, data_dir).where(F.col("active")).select("topic", "seed_word")


def validate_word_vectors(spark: SparkSession, data_dir: str, dim: int = DIM) -> DataFrame:
    """Vectors that are unusable (wrong length, non-finite, all zero) or words that
    no cleaned, lower-cased token can equal."""
    v = tables.word_vectors(spark, data_dir)
    vec = F.col("vector")
    non_finite = F.exists(vec, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    issues = F.array(
        F.when(F.size(vec) != dim, F.lit("wrong_length")),
        F.when(non_finite, F.lit("non_finite")),
        F.when(F.forall(vec, lambda x: x == 0), F.lit("zero_norm")),
        F.when(~F.col("word").rlike(r"^[a-z0-9']+\z"), F.lit("unreachable")),
    )
    found = cp.explode_elements(v, issues, "issue", keep=["word"])
    return found.where(F.col("issue").isNotNull())


def check_seed_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seed row with whether its word has a vector and a trained vector.

    The seed words (one per seed row) are held as a hash set in the plan, so
    only their occurrences are taken out of the token arrays and counted.
    """
    seeds = tables.topic_seeds(spark, data_dir)
    words = tables.word_vectors(spark, data_dir).select("word")
    seed_words = seeds.select(F.col("seed_word").alias("word")).where(F.col("word").isNotNull()).distinct()
    wanted = sorted(r["word"] for r in seed_words.collect())
    tokens = cp.training_tokens(tables.forum_comments(spark, data_dir), keep=())
    hits = tokens.select(F.filter("filtered_tokens", lambda t: t.isin(wanted)).alias("hits"))
    exploded = cp.explode_elements(hits, "hits", "word")
    vocab = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 5)
    in_vectors = words.join(seed_words, "word", "left_semi").select("word", F.lit(True).alias("in_vectors"))
    in_vocab = vocab.select("word", F.lit(True).alias("in_vocabulary"))
    out = (
        seeds.join(in_vectors, seeds["seed_word"] == in_vectors["word"], "left")
        .drop("word")
        .join(in_vocab, seeds["seed_word"] == in_vocab["word"], "left")
        .drop("word")
    )
    return out.select(
        "seed_id", "topic", "seed_word", "active",
        F.coalesce("in_vectors", F.lit(False)).alias("in_vectors"),
        F.coalesce("in_vocabulary", F.lit(False)).alias("in_vocabulary"),
    )


def nearest_words(spark: SparkSession, data_dir: str, k: int = KEYWORDS_PER_SEED) -> DataFrame:
    """The ``k`` most similar other words of every active seed; fails naming any
    seed without a vector."""
    vectors = tables.word_vectors(spark, data_dir)
    return nb.nearest_words(vectors, active_seeds(spark, data_dir), k).select(
        "topic", "seed_word", "rank", "word", "similarity"
    )


def seed_keywords(spark: SparkSession, data_dir: str, k: int = KEYWORDS_PER_SEED) -> DataFrame:
    """``(word, label)`` keywords from the vector table's nearest words."""
    return nb.label_keywords(nearest_words(spark, data_dir, k))


def expand_seed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled keywords of every active seed, stored as the keyword table."""
    path = f"{workspace.job_dir(spark, 'keywords')}/keywords"
    models.write_keywords(seed_keywords(spark, data_dir), path)
    return models.read_keywords(spark, path)


def keyword_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyword table to a folder, replacing earlier output, and read it back."""
    path = f"{workspace.job_dir(spark, 'keyword-roundtrip')}/keywords"
    kw = seed_keywords(spark, data_dir)
    models.write_keywords(kw, path)
    models.write_keywords(kw, path)
    return models.read_keywords(spark, path)


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords assigned to more than one topic."""
    kw = seed_keywords(spark, data_dir)
    per_word = kw.groupBy("word").agg(F.sort_array(F.collect_set("label")).alias("labels"))
    return per_word.select("word", F.size("labels").cast("bigint").alias("n_labels"), "labels").where(
        F.col("n_labels") >= 2
    )


def seed_similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.seed_similarity(tables.word_vectors(spark, data_dir), active_seeds(spark, data_dir))


def table_word_model(spark: SparkSession, data_dir: str, dim: int = DIM) -> Word2VecModel:
    """The word-vector table as a Word2Vec model, stored once per input version.

    Raises ``ValueError`` with the first words whose vector is null or not ``dim``
    long; ``validate_word_vectors`` lists vectors of another length.
    """
    path_in = tables.table_path(data_dir, "word_vectors")
    key = workspace.input_signature(spark, [path_in])
    path = workspace.keyed_dir(spark, "table-word-model", key, dim)
    if workspace.latest_version(spark, path) is None:
        vectors = tables.word_vectors(spark, data_dir)
        wrong = vectors.where(~F.size("vector").eqNullSafe(F.lit(dim))).select("word").orderBy("word").limit(20).collect()
        if wrong:
            raise ValueError(f"word vectors that don't have {dim} values, the first 20 at most: {[r['word'] for r in wrong]}")
        models.save_vectors_as_word_model(spark, vectors, path, dim)
    return models.load_word_model(path)


def word_vector_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the vector table as the word model (twice, to the same path) and load it."""
    path = f"{workspace.job_dir(spark, 'word-model')}/model"
    vectors = tables.word_vectors(spark, data_dir)
    models.save_vectors_as_word_model(spark, vectors, path, DIM)
    models.save_vectors_as_word_model(spark, vectors, path, DIM)
    return models.word_model_vectors(models.load_word_model(path))


def embed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyword with the vector the classifier trains on."""
    kw = seed_keywords(spark, data_dir).withColumn("tokens", tx.tokenize("word"))
    return em.embed(kw, table_word_model(spark, data_dir)).select("word", "label", "features")


def _scoring_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return cp.scoring_tokens(tables.forum_comments(spark, data_dir))


def embed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Averaged word vector of every scoring-corpus comment."""
    df = em.embed(_scoring_tokens(spark, data_dir), table_word_model(spark, data_dir))
    return df.select(*KEYS, "topic", "features")


def vocabulary_indicator_model(spark: SparkSession, data_dir: str) -> Word2VecModel:
    """A one-dimensional word model giving every vocabulary word the vector [1].

    Averaging with it yields the share of a text's tokens that have a vector, so
    known-token counts come from the same broadcast ``transform`` as text
    vectors, without exploding tokens or shuffling.
    """
    path_in = tables.table_path(data_dir, "word_vectors")
    key = workspace.input_signature(spark, [path_in])
    path = workspace.keyed_dir(spark, "vocabulary-indicator", key)
    if workspace.latest_version(spark, path) is None:
        words = tables.word_vectors(spark, data_dir).select(
            "word", F.array(F.lit(1.0)).cast("array<float>").alias("vector")
        )
        models.save_vectors_as_word_model(spark, words, path, 1)
    return models.load_word_model(path)


def known_token_counts(df: DataFrame, indicator: Word2VecModel, tokens_col: str = "tokens") -> DataFrame:
    """Add ``n_tokens`` and ``n_known`` (occurrences of tokens with a vector)."""
    shares = em.embed(df, indicator, tokens_col, "_share")
    n = F.size(tokens_col)
    return shares.withColumn("n_tokens", n).withColumn(
        "n_known", F.round(F.col("_share")[0] * n).cast("int")
    ).drop("_share")


def comment_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comment, how many of its tokens have a word vector."""
    counted = known_token_counts(_scoring_tokens(spark, data_dir), vocabulary_indicator_model(spark, data_dir))
    out = counted.select(*KEYS, "topic", "n_tokens", "n_known")
    return out.withColumn(
        "coverage", F.when(F.col("n_tokens") > 0, F.col("n_known") / F.col("n_tokens"))
    )


def unknown_token_rate_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    cov = comment_vocabulary_coverage(spark, data_dir)
    agg = cov.groupBy("topic").agg(
        F.sum("n_tokens").cast("bigint").alias("n_tokens"),
        F.sum(F.col("n_tokens") - F.col("n_known")).cast("bigint").alias("n_unknown"),
    )
    return agg.withColumn(
        "unknown_rate", F.when(F.col("n_tokens") > 0, F.col("n_unknown") / F.col("n_tokens"))
    )


def zero_vector_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, comments whose averaged vector is all zeros."""
    emb = embed_comments(spark, data_dir)
    return emb.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.sum(F.when(vx.is_zero("features"), 1).otherwise(0)).cast("bigint").alias("n_zero"),
    )


def keyword_coverage_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic community, how many comments contain a keyword of their own
    topic, and how many contain any keyword.

    Keywords (seeds x 50 rows, lower-cased as tokens are) are fetched once and
    placed in the plan as hash sets, so comments are checked where they lie and
    only per-topic counts are shuffled.
    """
    kw = seed_keywords(spark, data_dir).select(F.lower("word").alias("w"), "label").distinct().collect()
    by_label: dict[str, list[str]] = {}
    for r in kw:
        by_label.setdefault(r["label"], []).append(r["w"])
    all_words = sorted({r["w"] for r in kw})
    tokens = _scoring_tokens(spark, data_dir)
    def has_any(words: list[str]):
        return F.exists("tokens", lambda t: t.isin(words)) if words else F.lit(False)

    own = F.lit(False)
    for label, words in sorted(by_label.items()):
        own = F.when(F.col("topic") == label, has_any(sorted(words))).otherwise(own)
    any_kw = has_any(all_words)
    counts = tokens.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.sum(F.when(own, 1).otherwise(0)).cast("bigint").alias("n_with_own_keyword"),
        F.sum(F.when(any_kw, 1).otherwise(0)).cast("bigint").alias("n_with_any_keyword"),
    )
    return counts.withColumn("own_keyword_rate", F.col("n_with_own_keyword") / F.col("n_comments"))


# Reference SQL (DuckDB).  Cosine similarity in double precision; a zero
# vector's similarity is 0.
def _sql_norm(v: str) -> str:
    return f"sqrt(list_sum(list_transform({v}, lambda x: x::DOUBLE * x::DOUBLE)))"


def _sql_cosine(a: str, b: str) -> str:
    return (
        f"CASE WHEN {_sql_norm(a)} = 0 OR {_sql_norm(b)} = 0 THEN 0.0 ELSE "
        f"list_dot_product({a}::DOUBLE[], {b}::DOUBLE[]) / ({_sql_norm(a)} * {_sql_norm(b)}) END"
    )


_ACTIVE_SEEDS = (
    "SELECT s.topic, s.seed_word, w.vector AS sv FROM topic_seeds s JOIN word_vectors w ON w.word = s.seed_word "
    "WHERE s.active"
)
NEAREST_WORDS_SQL = (
    "SELECT topic, seed_word, CAST(rank AS INTEGER) AS rank, word, similarity FROM ("
    "SELECT *, row_number() OVER (PARTITION BY topic, seed_word ORDER BY similarity DESC, word) AS rank FROM ("
    f"SELECT s.topic, s.seed_word, w.word, {_sql_cosine('w.vector', 's.sv')} AS similarity "
    f"FROM ({_ACTIVE_SEEDS}) s, word_vectors w WHERE w.word <> s.seed_word)) WHERE rank <= 50"
)
SEED_KEYWORDS_SQL = f"SELECT word, topic AS label FROM ({NEAREST_WORDS_SQL})"
KEYWORD_OVERLAP_SQL = (
    "SELECT word, count(DISTINCT label) AS n_labels, list_sort(list_distinct(list(label))) AS labels "
    f"FROM ({SEED_KEYWORDS_SQL}) GROUP BY word HAVING count(DISTINCT label) >= 2"
)
SEED_SIMILARITY_SQL = (
    f"SELECT a.topic AS topic_a, b.topic AS topic_b, {_sql_cosine('a.sv', 'b.sv')} AS similarity "
    f"FROM ({_ACTIVE_SEEDS}) a, ({_ACTIVE_SEEDS}) b "
    "WHERE a.topic <> b.topic OR a.seed_word <> b.seed_word"
)
VECTOR_ISSUES_SQL = (
    "SELECT word, issue FROM (SELECT word, unnest(["
    "CASE WHEN len(vector) <> 50 THEN 'wrong_length' END, "
    "CASE WHEN list_bool_or(list_transform(vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))) "
    "THEN 'non_finite' END, "
    "CASE WHEN list_bool_and(list_transform(vector, lambda x: x = 0)) THEN 'zero_norm' END, "
    "CASE WHEN NOT regexp_full_match(word, '[a-z0-9'']+') THEN 'unreachable' END]) AS issue "
    "FROM word_vectors) WHERE issue IS NOT NULL"
)
WORD_VECTORS_SQL = "SELECT word, vector FROM word_vectors"


SEED_VOCABULARY_CHECK_SQL = (
    "SELECT s.seed_id, s.topic, s.seed_word, s.active, "
    "coalesce(s.seed_word IN (SELECT word FROM word_vectors), false) AS in_vectors, "
    f"coalesce(s.seed_word IN (SELECT word FROM ({corpus_jobs.TRAINING_VOCABULARY_SQL})), false) AS in_vocabulary "
    "FROM topic_seeds s"
)
_SCORING_TOKENS = (
    f"SELECT comment_id, retrieved_on, topic, {tx.sql_tokenize('clean_body')} AS tokens "
    f"FROM ({corpus_jobs.SCORING_CORPUS_SQL})"
)
VOCABULARY_COVERAGE_SQL = (
    "SELECT comment_id, retrieved_on, topic, n_tokens, n_known, "
    "CASE WHEN n_tokens > 0 THEN n_known / n_tokens END AS coverage FROM ("
    "SELECT comment_id, retrieved_on, topic, CAST(len(tokens) AS INTEGER) AS n_tokens, "
    "CAST(len(list_filter(tokens, lambda t: list_contains(ws, t))) AS INTEGER) AS n_known "
    f"FROM ({_SCORING_TOKENS}), (SELECT list(word) AS ws FROM word_vectors))"
)
UNKNOWN_TOKEN_RATE_SQL = (
    "SELECT topic, CAST(sum(n_tokens) AS BIGINT) AS n_tokens, CAST(sum(n_tokens - n_known) AS BIGINT) AS n_unknown, "
    "CASE WHEN sum(n_tokens) > 0 THEN sum(n_tokens - n_known) / sum(n_tokens) END AS unknown_rate "
    f"FROM ({VOCABULARY_COVERAGE_SQL}) GROUP BY topic"
)
ZERO_VECTOR_COMMENTS_SQL = (
    "SELECT topic, count(*) AS n_comments, "
    "count(*) FILTER (WHERE len(list_filter(tokens, lambda t: list_contains(nz, t))) = 0) AS n_zero "
    f"FROM ({_SCORING_TOKENS}), (SELECT list(word) AS nz FROM word_vectors "
    "WHERE NOT list_bool_and(list_transform(vector, lambda x: x = 0))) GROUP BY topic"
)
KEYWORD_COVERAGE_SQL = (
    f"WITH kw AS (SELECT DISTINCT lower(word) AS w, label FROM ({SEED_KEYWORDS_SQL})), "
    "own AS (SELECT label, list(w) AS ws FROM kw GROUP BY label), "
    "allk AS (SELECT list(w) AS ws FROM kw), "
    f"tok AS ({_SCORING_TOKENS}) "
    "SELECT tok.topic, count(*) AS n_comments, "
    "count(*) FILTER (WHERE own.ws IS NOT NULL AND len(list_filter(tokens, lambda t: list_contains(own.ws, t))) > 0) "
    "AS n_with_own_keyword, "
    "count(*) FILTER (WHERE len(list_filter(tokens, lambda t: list_contains(allk.ws, t))) > 0) AS n_with_any_keyword, "
    "count(*) FILTER (WHERE own.ws IS NOT NULL AND len(list_filter(tokens, lambda t: list_contains(own.ws, t))) > 0) "
    "/ count(*) AS own_keyword_rate "
    "FROM tok LEFT JOIN own ON own.label = tok.topic CROSS JOIN allk GROUP BY tok.topic"
)
