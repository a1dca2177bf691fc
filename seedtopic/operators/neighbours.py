"""Nearest words to seed words by cosine similarity.

Seeds are few (one or a handful per topic).  Their vectors are fetched once and
placed in the plan as constants, so every word row is scored against every seed
inside one generated projection: no join and no shuffle of the vector table.
The top ``k`` per seed is a ranked window whose per-partition limit runs before
the shuffle, so at most ``k`` rows per seed and partition are exchanged.  Seeds
are handled in chunks, so a long seed list costs more passes, not more memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedtopic import workspace
from seedtopic.functions import vectors as vx
from seedtopic.operators.corpus import explode_elements

SEED_CHUNK = 64
#: Group of the words whose vector is zero.
ZERO_CLUSTER = -1
#: Words that the groups of an index are learned from, at most.
INDEX_SAMPLE = 200_000
#: Angles are right to about this much.
ROUNDING = 1e-6


class MissingSeedError(ValueError):
    """Raised when a seed word has no vector."""


def seed_vectors(seeds: DataFrame, vectors: DataFrame, seed_col: str = "seed_word") -> list[tuple]:
    """``(topic, seed_word, vector)`` for every seed; raises naming missing seeds.

    Matching is exact (case and spaces matter).  Only the seed rows reach the
    driver.
    """
    found = seeds.join(vectors, seeds[seed_col] == vectors["word"], "left").select(
        "topic", F.col(seed_col).alias("seed_word"), "vector"
    )
    rows = found.distinct().collect()
    missing = sorted({str(r["seed_word"]) for r in rows if r["vector"] is None})
    if missing:
        raise MissingSeedError(f"seed words without a vector: {', '.join(missing)}")
    return [(r["topic"], r["seed_word"], [float(x) for x in r["vector"]]) for r in rows]


def _norm(values: Sequence[float]) -> float:
    return sum(v * v for v in values) ** 0.5


def cosine(product: Column, norms: Column) -> Column:
    """Cosine similarity from a dot product and the product of norms; rounding never leads beyond -1 or 1."""
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), product / norms))


def _scored(vectors: DataFrame, chunk: list[tuple]) -> DataFrame:
    """One row per (seed, other word) with the cosine similarity."""
    base = vectors.select("word", vx.as_double("vector").alias("_v")).withColumn("_n", vx.norm("_v"))
    entries = []
    for topic, seed_word, vec in chunk:
        sim = F.when((F.col("_n") == 0) | F.lit(_norm(vec) == 0), F.lit(0.0)).otherwise(
            cosine(vx.dot("_v", vx.literal_vector(vec)), F.col("_n") * F.lit(_norm(vec) or 1.0))
        )
        entry = F.struct(
            F.lit(topic).alias("topic"), F.lit(seed_word).alias("seed_word"), sim.alias("similarity")
        )
        entries.append(F.when(F.col("word") != F.lit(seed_word), entry))
    exploded = explode_elements(base, F.array(*entries), "_e", keep=["word"]).where(F.col("_e").isNotNull())
    return exploded.select("_e.topic", "_e.seed_word", "word", "_e.similarity")


def top_k_per_seed(scored: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("topic", "seed_word").orderBy(F.col("similarity").desc(), F.col("word"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("topic", "seed_word", "rank", "word", "similarity")


def nearest_words(
    vectors: DataFrame, seeds: DataFrame, k: int = 50, seed_col: str = "seed_word"
) -> DataFrame:
    """For every seed, its ``k`` most similar other words (ties by word).

    ``vectors`` is ``(word, vector)``; ``seeds`` has ``topic`` and the seed
    column.  Returns ``topic, seed_word, rank, word, similarity``.
    """
    found = seed_vectors(seeds, vectors, seed_col)
    parts = [
        top_k_per_seed(_scored(vectors, found[i : i + SEED_CHUNK]), k)
        for i in range(0, len(found), SEED_CHUNK)
    ]
    if not parts:
        return vectors.sparkSession.createDataFrame(
            [], "topic string, seed_word string, rank int, word string, similarity double"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_keywords(neighbours: DataFrame) -> DataFrame:
    """Keywords labelled by their seed's topic; a word near two seeds keeps both."""
    return neighbours.select("word", F.col("topic").alias("label"))


def seed_similarity(vectors: DataFrame, seeds: DataFrame) -> DataFrame:
    """Cosine similarity of every ordered pair of distinct seeds that have vectors.

    Seeds without a vector are left out.  Each present seed row is scored
    against the other seeds' vectors, placed in the plan as constants.
    """
    present = seeds.join(vectors, seeds["seed_word"] == vectors["word"], "inner").select(
        "topic", "seed_word", "vector"
    )
    found = [(r["topic"], r["seed_word"], [float(x) for x in r["vector"]]) for r in present.collect()]
    if len(found) < 2:
        return seeds.sparkSession.createDataFrame([], "topic_a string, topic_b string, similarity double")
    rows = present.select(
        F.col("topic").alias("topic_a"), "seed_word", vx.as_double("vector").alias("_v")
    ).withColumn("_n", vx.norm("_v"))
    entries = []
    for topic, seed_word, vec in found:
        n = _norm(vec)
        sim = F.when((F.col("_n") == 0) | F.lit(n == 0), F.lit(0.0)).otherwise(
            cosine(vx.dot("_v", vx.literal_vector(vec)), F.col("_n") * F.lit(n or 1.0))
        )
        other = (F.col("topic_a") != F.lit(topic)) | (F.col("seed_word") != F.lit(seed_word))
        entries.append(F.when(other, F.struct(F.lit(topic).alias("topic_b"), sim.alias("similarity"))))
    out = explode_elements(rows, F.array(*entries), "_e", keep=["topic_a"]).where(F.col("_e").isNotNull())
    return out.select("topic_a", "_e.topic_b", "_e.similarity")


def build_word_index(vectors: DataFrame, path: str, seed: int = 42) -> None:
    """Store an index of ``(word, vector)`` for ``indexed_nearest_words`` as a new version at ``path``.

    Words are grouped around about sqrt(n) centres by k-means on their directions,
    learned from ``INDEX_SAMPLE`` words at most.  The table ``words`` holds each word
    with its group and its angle to the centre, in that order, and ``centres`` the
    direction and the number of words of each group.  Zero vectors form a group of their own.
    """
    spark = vectors.sparkSession
    base = vectors.select("word", vx.as_double("vector").alias("vector")).withColumn("length", vx.norm("vector"))
    directed = base.where(F.col("length") > 0).withColumn("features", array_to_vector("vector"))
    n = directed.count()
    centres = np.zeros((0, 1))
    grouped = base.select("word", "vector", F.lit(ZERO_CLUSTER).alias("cluster"), F.lit(0.0).alias("angle")).where("length = 0")
    if n:
        sample = directed.sample(min(1.0, INDEX_SAMPLE / n), seed) if n > INDEX_SAMPLE else directed
        kmeans = KMeans(k=math.ceil(math.sqrt(n)), seed=seed, distanceMeasure="cosine", predictionCol="cluster", maxIter=10)
        model = kmeans.fit(sample.select("features"))
        centres = np.array(model.clusterCenters())
        centres = centres / np.linalg.norm(centres, axis=1, keepdims=True)

        @F.arrow_udf("double")
        def angle(found: pa.Array, clusters: pa.Array) -> pa.Array:
            rows = found.flatten().to_numpy().reshape(len(found), -1)
            cosines = (rows * centres[clusters.to_numpy()]).sum(axis=1) / np.linalg.norm(rows, axis=1)
            return pa.array(np.arccos(np.clip(cosines, -1, 1)))

        near = model.transform(directed).select("word", "vector", "cluster", angle("vector", "cluster").alias("angle"))
        grouped = near.unionByName(grouped)
    version = workspace.new_version(path)
    grouped.repartitionByRange("cluster", "angle").sortWithinPartitions("cluster", "angle").write.parquet(f"{version}/words")
    sizes = {row["cluster"]: row["count"] for row in spark.read.parquet(f"{version}/words").groupBy("cluster").count().collect()}
    rows = [(k, sizes.get(k, 0), centre.tolist()) for k, centre in enumerate(centres)] + [(ZERO_CLUSTER, sizes.get(ZERO_CLUSTER, 0), None)]
    spark.createDataFrame(rows, "cluster int, n long, centre array<double>").write.parquet(f"{version}/centres")
    workspace.mark_ready(spark, version)


def _in_reach(words: DataFrame, seeds: list[tuple], reach: list[tuple[int, int, float, float]]) -> DataFrame:
    """Exact similarities of the seeds with words of some groups.

    ``reach``: seed number, group, and the least and largest angle to the centre that a word may have.
    """
    spark = words.sparkSession
    asked = spark.createDataFrame([(k, *seed) for k, seed in enumerate(seeds)], "seed int, topic string, seed_word string, seed_vector array<double>")
    ranges = spark.createDataFrame(reach, "seed int, cluster int, least double, most double")
    clusters = sorted({cluster for _, cluster, _, _ in reach})
    near = words.where(F.col("cluster").between(clusters[0], clusters[-1])).join(F.broadcast(ranges), "cluster").where(F.col("angle").between(F.col("least"), F.col("most")))
    pairs = near.join(F.broadcast(asked), "seed").where(F.col("word") != F.col("seed_word"))
    lengths = vx.norm("vector") * vx.norm("seed_vector")
    similarity = F.when(lengths == 0, 0.0).otherwise(cosine(vx.dot("vector", "seed_vector"), lengths))
    return pairs.select("topic", "seed_word", "word", similarity.alias("similarity"))


def indexed_nearest_words(index: str, seeds: DataFrame, vectors: DataFrame, k: int = 50) -> DataFrame:
    """The same words as ``nearest_words``, without comparing each seed with every word.

    The words of the groups nearest to a seed, ``k`` at least, tell how far away its
    k-th neighbour can be.  A word's angle to its centre then shows whether the word can
    be nearer: the angle between a word and the seed is at least the difference
    between their angles to any centre.  Only words in reach are compared.

    ``index``: the folder of a version written by ``build_word_index`` from ``vectors``.
    """
    spark = vectors.sparkSession
    found = seed_vectors(seeds, vectors)
    words = spark.read.parquet(f"{index}/words")
    groups = spark.read.parquet(f"{index}/centres").orderBy("cluster").collect()
    if not found or not any(g["n"] for g in groups):
        return spark.createDataFrame([], "topic string, seed_word string, rank int, word string, similarity double")
    directions = np.array([g["centre"] for g in groups if g["centre"]]).reshape(len(groups) - 1, -1)
    sizes = np.array([g["n"] for g in groups if g["centre"]])
    seed_matrix = np.array([vector for _, _, vector in found])
    lengths = np.linalg.norm(seed_matrix, axis=1, keepdims=True)
    unit = seed_matrix / np.where(lengths > 0, lengths, 1)
    angles = np.arccos(np.clip(unit @ directions.T, -1, 1)) if len(directions) else np.zeros((len(found), 0))

    first = []
    for seed, order in enumerate(np.argsort(angles, axis=1)):
        enough = int(np.searchsorted(np.cumsum(sizes[order]), k + 1)) + 1
        first += [(seed, int(cluster), 0.0, math.pi) for cluster in order[:enough]]
    least = {}
    if first:
        nearest = top_k_per_seed(_in_reach(words, found, first), k).where(F.col("rank") == k)
        least = {(r["topic"], r["seed_word"]): r["similarity"] for r in nearest.collect()}

    reach = []
    for seed, (topic, seed_word, _) in enumerate(found):
        similarity = least.get((topic, seed_word), -1.0) if lengths[seed] else -1.0
        limit = math.acos(similarity) + ROUNDING
        reach += [(seed, cluster, float(a - limit), float(a + limit)) for cluster, a in enumerate(angles[seed])]
        if similarity <= ROUNDING:
            reach.append((seed, ZERO_CLUSTER, 0.0, 0.0))
    return top_k_per_seed(_in_reach(words, found, reach), k)


def similar_words(words: DataFrame, vectors: DataFrame, k: int = 50) -> DataFrame:
    """For every row of ``words`` (column ``looked_up``), its ``k`` most similar other words in a trained vocabulary.

    ``vectors`` is the table of a trained model, which MLlib keeps on the driver
    anyway; it is broadcast as one matrix and each task compares its words with it.
    Returns ``looked_up, rank, word, similarity``; unknown words give no rows.
    """
    known = vectors.orderBy("word").toPandas()
    matrix = np.array(known["vector"].tolist(), dtype=float).reshape(len(known), -1)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    names = known["word"].tolist()
    shared = words.sparkSession.sparkContext.broadcast((names, matrix / np.where(norms > 0, norms, 1)))

    def search(batches):
        names, unit = shared.value
        place = {w: i for i, w in enumerate(names)}
        for batch in batches:
            for word in batch["looked_up"]:
                if word in place:
                    similarity = np.clip(unit @ unit[place[word]], -1, 1)
                    similarity[place[word]] = -np.inf
                    wanted = min(k, len(names) - 1)
                    # all words as near as the last one wanted, so that ties go by word
                    near = np.flatnonzero(similarity >= np.partition(similarity, -wanted)[-wanted]) if wanted else []
                    order = sorted(near, key=lambda i: (-similarity[i], i))[:wanted]
                    yield pd.DataFrame({"looked_up": word, "rank": range(1, len(order) + 1), "word": [names[i] for i in order], "similarity": similarity[order]})

    return words.select("looked_up").mapInPandas(search, "looked_up string, rank int, word string, similarity double")
