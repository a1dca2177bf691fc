"""Trained topic labelling: word vectors, seed keywords, classifier, predictions.

``TopicModels`` owns the artefacts of one training setup on one input version:
the token table, the word model, the keyword table, the classifier with its
label dictionary, the training metrics and the predictions table.  They live in
one folder under the session's shared folder, keyed by the input files and the
settings, so the jobs below train once and later jobs load what is stored.  Each
artefact is stored as a new version that is marked ready once complete;
retraining adds a version and readers take the newest.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedtopic import workspace
from seedtopic.functions import text as tx
from seedtopic.operators import classify as cl
from seedtopic.operators import corpus as cp
from seedtopic.operators import embed as em
from seedtopic.operators import metrics as mt
from seedtopic.operators import neighbours as nb
from seedtopic.operators import skipgram as sg
from seedtopic.operators import snapshots as sn
from seedtopic.plans import feed as feed_jobs
from seedtopic.sources import feed as fp
from seedtopic.sources import models, tables


@dataclass(frozen=True)
class Settings:
    """Training and scoring settings.

    The defaults are the standard setup: 50 dimensions, minimum count 5, one
    pass, window 5, seed 42, 50 keywords per seed, empty tokens kept and stop words
    kept when scoring.  ``partitions`` tasks train at the same time (None: as many
    as suit the size of the text, 2 at least) and share what they learned after
    each of ``rounds`` parts of the text.
    """

    dim: int = 50
    min_count: int = 5
    window: int = 5
    step_size: float = 0.4
    max_sentence_length: int = 1000
    partitions: int | None = None
    rounds: int = 4
    seed: int = 42
    keywords_per_seed: int = 50
    drop_empty_tokens: bool = False
    scoring_without_stop_words: bool = False


DEFAULT = Settings()
WEAK_LABELING = Settings(drop_empty_tokens=True, scoring_without_stop_words=True)


#: Artefacts that are only valid for one version of another.
MADE_FROM = {
    "keywords": "word_model",
    "classifier": "keywords",
    "training_metrics": "keywords",
    "tuned_classifier": "keywords",
    "predictions": "classifier",
}


class Labeller:
    """Labels comments with a word model and the classifier made from it."""

    spark: SparkSession
    settings: Settings

    def word_model(self) -> Word2VecModel:
        raise NotImplementedError

    def classifier(self) -> PipelineModel:
        raise NotImplementedError

    def comment_vectors(
        self, comments: DataFrame, keep: Iterable[str], communities: Iterable[str] | None = cp.TOPIC_COMMUNITIES, without_stop_words: bool | None = None
    ) -> DataFrame:
        """The usable comments of some communities (None: of all) with ``topic``, ``tokens`` and their vector ``features``."""
        s = self.settings
        if without_stop_words is None:
            without_stop_words = s.scoring_without_stop_words
        tokens = cp.scoring_tokens(comments, keep=keep, drop_stop_words=without_stop_words, drop_empty=s.drop_empty_tokens, communities=communities)
        return em.embed(tokens, self.word_model(), as_array=False)

    def score(
        self,
        comments: DataFrame,
        keep: Iterable[str] = ("comment_id", "retrieved_on", "subreddit"),
        without_stop_words: bool | None = None,
        communities: Iterable[str] | None = cp.TOPIC_COMMUNITIES,
        classifier: PipelineModel | None = None,
    ) -> DataFrame:
        """Predicted topic and its probability for the usable comments of some
        communities (repeats kept).  ``without_stop_words`` overrides the setting
        of the same name for this scoring only, ``classifier`` the stored one."""
        scored = cl.predict(classifier or self.classifier(), self.comment_vectors(comments, keep, communities, without_stop_words))
        # Fenced, so a later filter on the prediction is not rewritten into the
        # scoring functions and evaluated ahead of the corpus filters.
        out = scored.select(
            *keep,
            F.col("topic").alias("true_topic"),
            F.col("predicted_label").alias("predicted_topic"),
            "probability",
        )
        return cp.computed_once(out)


class TopicModels(Labeller):
    """Artefacts of one training setup over ``data_dir``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, comments_json: str | None = None, with_feed: bool = False
    ):
        """``comments_json`` names a file or folder of JSON lines to use instead of the ``forum_comments`` table.

        ``with_feed``: use the current comments after all updates of ``comment_feed``.
        """
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self._loaded: dict[str, object] = {}  # models by the path of their version
        self.comments_json = comments_json
        self.with_feed = with_feed
        inputs = [comments_json or tables.table_path(data_dir, "forum_comments"), tables.table_path(data_dir, "topic_seeds")]
        if with_feed:
            inputs.append(tables.table_path(data_dir, "comment_feed"))
        key = workspace.input_signature(spark, inputs)
        self.root = workspace.keyed_dir(spark, "topic-models", key, dataclasses.astuple(settings))

    # -- paths and markers -------------------------------------------------
    def _path(self, name: str) -> str:
        """Folder of an artefact; what is made from a trained one lies in a folder of that version."""
        if name not in MADE_FROM:
            return f"{self.root}/{name}"
        source = workspace.require_version(self.spark, self._path(MADE_FROM[name]))
        return f"{self.root}/{name}/{source.rsplit('/', 1)[-1]}"

    def _ready(self, name: str) -> bool:
        return workspace.latest_version(self.spark, self._path(name)) is not None

    # -- inputs --------------------------------------------------------------
    def comments(self) -> DataFrame:
        """The comments to learn from; those that take parsing or merging are stored first."""
        dump = tables.forum_comments(self.spark, self.data_dir)
        if not self.comments_json and not self.with_feed:
            return dump
        path = self._path("comments")
        if not self._ready("comments"):
            if self.comments_json:
                comments = fp.read_comment_lines(self.spark, self.comments_json)
            else:
                comments = sn.upsert_snapshots(dump, feed_jobs.accepted_feed_rows(tables.comment_feed(self.spark, self.data_dir)))
            models.write_table(comments, path)
        return models.read_table(self.spark, path)

    def active_seeds(self) -> DataFrame:
        seeds = tables.topic_seeds(self.spark, self.data_dir)
        return seeds.where(F.col("active")).select("topic", "seed_word")

    # -- word model ----------------------------------------------------------
    def training_tokens(self) -> DataFrame:
        """The token table word-vector training reads, written once so training
        makes its passes over stored rows instead of recleaning the comments."""
        path = self._path("training_tokens")
        if not self._ready("training_tokens"):
            tokens = cp.training_tokens(self.comments(), keep=(), drop_empty=self.settings.drop_empty_tokens)
            models.write_table(tokens, path)
        return models.read_table(self.spark, path)

    def train_word_model(self) -> Word2VecModel:
        s = self.settings
        tokens = cp.sentences(self.training_tokens(), "filtered_tokens", s.max_sentence_length)
        vectors = sg.train_word_vectors(tokens, "tokens", s.dim, s.min_count, s.window, s.partitions, s.rounds, s.step_size, s.seed)
        models.save_vectors_as_word_model(self.spark, vectors, self._path("word_model"), s.dim)
        return self.word_model()

    def word_model(self) -> Word2VecModel:
        """The newest stored word model; each version is loaded once."""
        if not self._ready("word_model"):
            return self.train_word_model()
        version = workspace.require_version(self.spark, self._path("word_model"))
        if version not in self._loaded:
            self._loaded[version] = models.load_word_model(self._path("word_model"))
        return self._loaded[version]

    # -- keywords --------------------------------------------------------------
    def extract_keywords(self) -> DataFrame:
        """Nearest vocabulary words of every active seed, stored as ``(word, label, similarity)``."""
        vectors = models.word_model_vectors(self.word_model())
        neighbours = nb.nearest_words(vectors, self.active_seeds(), self.settings.keywords_per_seed)
        models.write_table(neighbours.select("word", F.col("topic").alias("label"), "similarity"), self._path("keywords"))
        return models.read_keywords(self.spark, self._path("keywords"))

    def keywords(self) -> DataFrame:
        self.word_model()
        if self._ready("keywords"):
            return models.read_keywords(self.spark, self._path("keywords"))
        return self.extract_keywords()

    # -- classifier ------------------------------------------------------------
    def keyword_features(self) -> DataFrame:
        """The training rows of the classifier: ``label``, ``similarity`` to the seed and ``features``."""
        self.keywords()
        # The keyword table holds seeds x keywords_per_seed rows by construction,
        # so one partition keeps each of the solver's many passes to one task.
        kw = models.read_table(self.spark, self._path("keywords"), "word string, label string, similarity double").coalesce(1)
        return em.embed(kw.withColumn("tokens", tx.tokenize("word")), self.word_model(), as_array=False).select("label", "similarity", "features")

    def train_classifier(self) -> PipelineModel:
        # The table is cached while the solver makes its passes over it.
        train = self.keyword_features().persist()
        try:
            model = cl.train_classifier(train, features_col="features", label_col="label")
            metrics = cl.training_metrics(model, self.spark)
        finally:
            train.unpersist()
        models.write_table(metrics, self._path("training_metrics"))
        models.save_classifier(model, self._path("classifier"), self.spark)
        return self.classifier()

    def classifier(self) -> PipelineModel:
        """The classifier of the newest keywords; each version is loaded once."""
        self.keywords()
        if not self._ready("classifier"):
            return self.train_classifier()
        version = workspace.require_version(self.spark, self._path("classifier"))
        if version not in self._loaded:
            self._loaded[version] = models.load_classifier(self._path("classifier"), self.spark)
        return self._loaded[version]

    def training_metrics(self) -> DataFrame:
        self.classifier()
        return models.read_table(self.spark, self._path("training_metrics"))

    def save_tuned_classifier(self, model: PipelineModel) -> None:
        """Store a classifier with other settings beside the standard one, for ``score(..., classifier=...)``."""
        models.save_classifier(model, self._path("tuned_classifier"), self.spark)

    def tuned_classifier(self) -> PipelineModel:
        return models.load_classifier(self._path("tuned_classifier"), self.spark)

    def model_set(self) -> models.ModelSet:
        """The newest stored models, trained if they are not, where each is made from the one before."""
        self.classifier()
        word_model = workspace.require_version(self.spark, f"{self.root}/word_model")
        keywords = workspace.require_version(self.spark, f"{self.root}/keywords/{word_model.rsplit('/', 1)[-1]}")
        classifier = workspace.require_version(self.spark, f"{self.root}/classifier/{keywords.rsplit('/', 1)[-1]}")
        return models.ModelSet(word_model, keywords, classifier)

    # -- scoring ---------------------------------------------------------------
    def predictions(self) -> DataFrame:
        """The predictions table of the whole dump, written once."""
        self.classifier()
        path = self._path("predictions")
        if not self._ready("predictions"):
            comments = self.comments().withColumn("body_sha256", F.sha2("body", 256))
            keep = ("comment_id", "retrieved_on", "subreddit", "body_sha256")
            models.write_table(self.score(comments, keep=keep), path)
        return models.read_table(self.spark, path)


class StoredModels(Labeller):
    """The word model, keywords and classifier of one stored set."""

    def __init__(self, spark: SparkSession, stored: models.ModelSet, settings: Settings = DEFAULT):
        self.spark, self.stored, self.settings = spark, stored, settings

    @cached_property
    def _models(self) -> tuple[Word2VecModel, PipelineModel]:
        return Word2VecModel.load(self.stored.word_model), PipelineModel.load(self.stored.classifier)

    def word_model(self) -> Word2VecModel:
        return self._models[0]

    def classifier(self) -> PipelineModel:
        return self._models[1]

    def keywords(self) -> DataFrame:
        return self.spark.read.schema("word string, label string").parquet(self.stored.keywords)


#: Training partitions for a large corpus.
MANY_PARTITIONS = 8
PREDICTION_COLUMNS = ("comment_id", "subreddit", "true_topic", "predicted_topic")


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 50-dimension word vectors on all usable comment text, store the
    model (replacing an earlier one) and return its ``(word, vector)`` table."""
    return models.word_model_vectors(TopicModels(spark, data_dir).train_word_model())


def train_word_vectors_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-vector training spread over many training partitions."""
    m = TopicModels(spark, data_dir, dataclasses.replace(DEFAULT, partitions=MANY_PARTITIONS))
    return models.word_model_vectors(m.train_word_model())


def extract_topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each active seed into its nearest words in the trained word model;
    fails naming seeds missing from the vocabulary."""
    return TopicModels(spark, data_dir).extract_keywords()


def train_keyword_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the stored keywords and report its six training metrics."""
    m = TopicModels(spark, data_dir)
    m.train_classifier()
    return m.training_metrics()


def classifier_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.coefficient_rows(TopicModels(spark, data_dir).classifier(), spark)


def classify_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted topic of every usable comment of the five topic communities."""
    return TopicModels(spark, data_dir).predictions().select(*PREDICTION_COLUMNS)


def predicted_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = TopicModels(spark, data_dir).predictions()
    return preds.groupBy("predicted_topic").agg(F.count(F.lit(1)).alias("n_comments"))


def comment_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = TopicModels(spark, data_dir).predictions()
    conf = mt.confusion(preds, "true_topic", "predicted_topic")
    return conf.select(
        F.col("truth").alias("true_topic"), F.col("pred").alias("predicted_topic"), F.col("n").alias("n_comments")
    )


def evaluate_comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label accuracy and the frequency-rank accuracy of the predictions."""
    preds = TopicModels(spark, data_dir).predictions()
    conf = mt.confusion(preds, "true_topic", "predicted_topic")
    return mt.accuracies(conf).select(F.col("n").alias("n_comments"), "label_accuracy", "indexed_accuracy")


def top_comments_per_topic(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most confident distinct comments per predicted topic.

    Copies of a snapshot are removed before ranking, so that a comment with very
    many copies can't fill the ranks of its topic.
    """
    columns = ["predicted_topic", "comment_id", "retrieved_on", "probability"]
    distinct = TopicModels(spark, data_dir).predictions().select(*columns).dropDuplicates(columns[:3])
    order = [F.col("probability").desc(), F.col("comment_id"), F.col("retrieved_on")]
    ranked = distinct.withColumn("rank", F.row_number().over(Window.partitionBy("predicted_topic").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("predicted_topic", "rank", "comment_id", "retrieved_on", "probability")


def score_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with stop words removed before averaging (same trained models)."""
    m = TopicModels(spark, data_dir)
    return m.score(m.comments(), without_stop_words=True).select(*PREDICTION_COLUMNS)


def weak_topic_labeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """From comments and seed words alone: train the word model, expand the seeds,
    train the classifier and label every topic-community comment.

    Empty tokens are dropped before training and scoring, and stop words are
    removed when scoring.  Every artefact is stored and the predictions written.
    """
    m = TopicModels(spark, data_dir, WEAK_LABELING)
    m.train_word_model()
    m.extract_keywords()
    m.train_classifier()
    path = f"{m.root}/predictions-{uuid.uuid4().hex[:12]}"
    m.score(m.comments()).write.parquet(path)
    return spark.read.parquet(path).select("comment_id", "true_topic", "predicted_topic")


def label_comment_lines(spark: SparkSession, lines: str, data_dir: str) -> DataFrame:
    """From raw JSON lines to labelled comments: train every model on the lines of the
    file or folder ``lines`` and label those of the topic communities.

    Only the seeds come from ``data_dir``.  Bad lines and those without usable text are
    left out; a line without an id is a comment like any other.  Everything trained
    is stored, and the predictions are written.
    """
    return TopicModels(spark, data_dir, comments_json=lines).predictions().select("comment_id", "true_topic", "predicted_topic")


class UnknownWordError(ValueError):
    """Raised when a word that was asked for is not in the vocabulary."""


def seed_keyword_search(spark: SparkSession, data_dir: str, k: int = 50, word: str | None = None) -> DataFrame:
    """The nearest words of every word that users typed, from the stored word model.

    Typed words are compared without outer whitespace and in lower case.  A lookup
    without an answer has one row with rank 0.  With ``word``, only that word is
    looked up, and an unknown one is an error.
    """
    vectors = models.word_model_vectors(TopicModels(spark, data_dir).word_model())
    if word is not None:
        asked = spark.createDataFrame([(word.strip(tx.BLANKS).lower(),)], "looked_up string")
        if vectors.join(asked, F.col("word") == F.col("looked_up")).isEmpty():
            raise UnknownWordError(f"not in the vocabulary: {word!r}")
        return nb.similar_words(asked, vectors, k).select(F.lit(word).alias("typed_word"), "rank", "word", "similarity")
    looked_up = F.lower(F.btrim("typed_word", F.lit(tx.BLANKS)))
    lookups = tables.word_lookups(spark, data_dir).select("lookup_id", "typed_word", looked_up.alias("looked_up"))
    found = nb.similar_words(lookups.select("looked_up").distinct(), vectors, k)
    return lookups.join(found, "looked_up", "left").select(
        "lookup_id", "typed_word", F.coalesce("rank", F.lit(0)).alias("rank"), "word", "similarity"
    )


def with_stored_topics(comments: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add ``predicted_topic`` to comments whose very text was scored before; null for the others."""
    stored = predictions.groupBy("comment_id", "body_sha256").agg(F.first("predicted_topic").alias("predicted_topic"))
    return comments.withColumn("body_sha256", F.sha2("body", 256)).join(stored, ["comment_id", "body_sha256"], "left")


def rescore_changed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep predictions in step with merged feed updates, scoring only changed text.

    A stored prediction is kept, with the new snapshot time, if the comment still
    has the text it was made for.  Every other eligible comment is scored, and
    comments that became deleted, removed or ineligible leave the table.
    """
    m = TopicModels(spark, data_dir)
    updates = feed_jobs.accepted_feed_rows(tables.comment_feed(spark, data_dir))
    current = cp.filter_communities(cp.drop_deleted(sn.upsert_snapshots(m.comments(), updates)))
    joined = with_stored_topics(current, m.predictions())
    unscored = F.col("predicted_topic").isNull()
    joined_dir = workspace.job_dir(spark, "predictions-before")
    columns = ["comment_id", "subreddit", "retrieved_on", "predicted_topic", F.when(unscored, F.col("body")).alias("body")]
    joined.select(*columns).write.parquet(joined_dir)
    joined = spark.read.parquet(joined_dir)
    rescored = m.score(joined.where(unscored).drop("predicted_topic"), keep=("comment_id", "subreddit", "retrieved_on"))
    names = ["comment_id", "subreddit", F.col("retrieved_on").alias("body_retrieved_on"), "predicted_topic"]
    out_dir = workspace.job_dir(spark, "predictions-after")
    joined.where(~unscored).select(*names).unionByName(rescored.select(*names)).write.parquet(out_dir)
    workspace.remove_job_dir(spark, joined_dir)
    return spark.read.parquet(out_dir)
