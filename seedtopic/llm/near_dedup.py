"""Near-duplicate documents by weighted MinHash signatures made with darts.

A document is the bag of its runs of five words.  Every occurrence of a run owns
a region of unit weight into which darts are thrown: their times and coordinates
follow from hashes, so equal regions get equal darts in every document.  The
earliest dart of each coordinate is the signature; two documents agree in a
coordinate with the probability of their weighted Jaccard similarity.  A document
needs about as many darts as a signature has coordinates (times a logarithm),
however long it is.

Groups of coordinates (bands) are bucket keys.  First each document is compared
with one leader of each of its buckets, which puts the members of a large class
together at the cost of a few pairs for each.  What a bucket still holds of different
classes is then compared whole, in tiles: matrix products count the shared runs of all
pairs of a tile, and only links between classes leave it.  So every two documents
that share a bucket are compared or in one class, and by their texts, never by
their signatures alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedtopic.llm.components import connected_components
from seedtopic.llm.words import mix, runs, split_words, text_bytes, text_chunks
from seedtopic.workspace import shared_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With 25 bands of 5 coordinates, two texts of similarity 0.8 share no bucket once in 20,000 times.
BANDS, BAND_SIZE = 25, 5
COORDINATES = BANDS * BAND_SIZE
#: Expected darts of a document; about one in 20 then lacks a coordinate and gets more.
DARTS = COORDINATES * (math.log(COORDINATES) + 3)
#: Chance of at most 0, 1, 2, ... darts in a region of unit weight and unit time.
POISSON = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])
#: Documents in each half of a tile, and runs of words counted at once.
TILE, TILE_RUNS = 256, 8192

_STEP = np.uint64(0x9E3779B97F4A7C15)


def regions(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """One hash for every occurrence of every run of words, and the text it is from.

    The second occurrence of a run in a text differs from the first, and is equal
    to the second one in any other text.  A text of fewer words, but not none, is one run.
    """
    words = split_words(texts)
    owner, count = words.text_of_word(), np.diff(words.first)
    hashes = runs(words.hashes, SHINGLE_WORDS)
    whole = owner[: len(hashes)] == owner[SHINGLE_WORDS - 1 :] if len(hashes) else np.zeros(0, bool)
    found, owners = [hashes[whole]], [owner[: len(hashes)][whole]]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(count == n)
        found.append(runs(words.hashes, n)[words.first[short]] if len(short) else np.zeros(0, np.uint64))
        owners.append(short)
    hashes, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(len(hashes))
    repeat = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(hashes + repeat.astype(np.uint64) * _STEP), owner


def _throw(region: np.ndarray, owner: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All darts that hit the regions before the time ``until`` of their text: hash, time and text."""

    def repeated(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        which = np.repeat(np.arange(len(times)), times)
        return which, np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)

    which, period = repeated(np.ceil(until[owner]).astype(np.int64))
    cell = mix(region[which] + (period.astype(np.uint64) + np.uint64(1)) * _STEP)
    hit, number = repeated(np.searchsorted(POISSON, (cell >> np.uint64(11)) / float(1 << 53)))
    dart = mix(cell[hit] ^ mix(number.astype(np.uint64) + np.uint64(1)))
    time = period[hit] + (dart >> np.uint64(32)) / float(1 << 32)
    text = owner[which[hit]]
    early = time < until[text]
    return dart[early], time[early], text[early]


def signatures(texts: list[bytes | None]) -> np.ndarray:
    """The earliest dart of each coordinate, a row for each text; a text without words has zeros."""
    region, owner = regions(texts)
    weight = np.bincount(owner, minlength=len(texts))
    out = np.zeros(len(texts) * COORDINATES, dtype=np.uint64)
    until = DARTS / np.maximum(weight, 1)
    while len(region):
        dart, time, text = _throw(region, owner, until)
        place = text * COORDINATES + (dart & np.uint64(0xFFFFFFFF)).astype(np.int64) % COORDINATES
        last_first = np.argsort(-time, kind="stable")
        out[place[last_first]] = dart[last_first]
        missing = (out.reshape(-1, COORDINATES) == 0).any(axis=1)
        left = missing[owner]
        region, owner, until = region[left], owner[left], until * 2
    return out.reshape(-1, COORDINATES)


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), BANDS))
    for k in range(BAND_SIZE):
        keys = mix(keys * _STEP + signature[:, k::BAND_SIZE])
    return keys.view(np.int64)


def similarities(left: list[bytes | None], right: list[bytes | None]) -> np.ndarray:
    """Weighted Jaccard similarity of each text on the left with the one beside it."""
    (a, of_a), (b, of_b) = regions(left), regions(right)
    cuts = np.arange(1, len(left))
    pairs = zip(np.split(a, np.searchsorted(of_a, cuts)), np.split(b, np.searchsorted(of_b, cuts)), strict=True)
    shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in pairs])
    total = np.bincount(of_a, minlength=len(left)) + np.bincount(of_b, minlength=len(left))
    return shared / np.maximum(total - shared, 1)


def _text_key(text_col: str) -> dict[str, Column]:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return {"t1": F.xxhash64(text), "t2": F.xxhash64(F.lit(1), text)}


def _signed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every row with a number of its own, the hash of its text and its band keys (none without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text", row_cost=4096):
            found = signatures(text_bytes(batch.column("text")))
            keys = [k if s.any() else None for k, s in zip(band_keys(found), found, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "t1", "t2")), pa.array(keys, pa.list_(pa.int64()))], ["id", "t1", "t2", "bands"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumns(_text_key("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"id {kind}, t1 long, t2 long, bands array<long>").withColumn("row", F.monotonically_increasing_id())


def _with_leaders(nodes: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of each node and the leader of each of its buckets.

    One hash for all buckets chooses the leaders, so that the buckets of a large
    class have mostly the same ones.
    """
    keys = nodes.select("node", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.count("*").alias("n"), F.min_by("node", F.xxhash64("node")).alias("leader")).where("n > 1")
    led = keys.join(buckets, "key").where("node <> leader")
    return led.select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct().checkpoint()


def _tiles(nodes: DataFrame) -> DataFrame:
    """Deal the buckets that hold several classes into tiles: ``key, i, j, node, class``.

    The members of the largest class of a bucket only meet those of other classes,
    so a bucket costs the number of others times the number of all.
    """
    keys = nodes.select("node", "class", F.explode("bands").alias("key"))
    counts = keys.groupBy("key", "class").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
    buckets = counts.groupBy("key").agg(
        F.count("*").alias("classes"), F.sum("n").alias("n"), F.max("n").alias("n_main"), F.max_by("class", "n").alias("main"), F.bit_xor("members").alias("members")
    )
    # texts that are alike share several buckets; those with the same members are compared once
    buckets = buckets.where("classes > 1").groupBy("members", "n").agg(F.min(F.struct("key", "n_main", "main")).alias("bucket")).select("n", "bucket.*")
    small = F.col("n") <= 2 * TILE
    others = F.when(small, 1).otherwise(F.ceil((F.col("n") - F.col("n_main")) / TILE)).alias("others")
    mains = F.when(small, 0).otherwise(F.ceil(F.col("n_main") / TILE)).alias("mains")
    members = keys.join(buckets.select("key", "main", others, mains), "key")
    among_others = F.pmod(F.xxhash64("node"), F.col("others"))
    in_main = (F.col("class") == F.col("main")) & (F.col("mains") > 0)
    part = F.when(in_main, F.col("others") + F.pmod(F.xxhash64("node"), F.greatest("mains", F.lit(1)))).otherwise(among_others)
    met = F.sequence(F.lit(0).cast("long"), F.when(in_main, F.col("others") - 1).otherwise(F.col("others") + F.col("mains") - 1).cast("long"))
    dealt = members.select("key", "node", "class", part.alias("part"), F.explode(met).alias("met"))
    return dealt.select("key", F.least("part", "met").alias("i"), F.greatest("part", "met").alias("j"), "node", "class")


def shared_runs(found: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two of some sets share."""
    owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
    _, place, count = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    common = count[place] > 1
    owner, place = owner[common], (np.cumsum(count > 1) - 1)[place[common]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((len(found), len(found)))
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, TILE_RUNS):
        part = slice(*np.searchsorted(place, [start, start + TILE_RUNS]))
        holds = np.zeros((len(found), TILE_RUNS), dtype=np.float32)
        holds[owner[part], place[part] - start] = 1
        shared += holds @ holds.T
    return shared


def _joined(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """As few of the pairs as connect the same classes."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while x in above:
            x = above[x]
        return x

    needed = []
    for a, b in pairs:
        x, y = top(a), top(b)
        if x != y:
            above[max(x, y)] = min(x, y)
            needed.append((a, b))
    return needed


def _links_between_classes(tiles: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Classes ``a`` and ``b`` that hold similar texts, found by comparing all texts of each tile."""

    def links(classes: list[int], found: list[np.ndarray]) -> list[tuple[int, int]]:
        names, size = np.array(classes), np.array([len(f) for f in found])
        shared = shared_runs(found)
        alike = shared / np.maximum(size[:, None] + size - shared, 1) >= similarity
        one, other = np.nonzero(alike & (names[:, None] > names))
        return _joined(np.unique(np.stack([names[one], names[other]]), axis=1).T.tolist())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, classes, found = None, [], []
        for batch in batches:
            done = []
            for part in text_chunks([batch], "text"):
                hashes, owner = regions(text_bytes(part.column("text")))
                cuts = np.searchsorted(owner, np.arange(1, part.num_rows))
                for place, own in zip(zip(*(part.column(c).to_pylist() for c in ("key", "i", "j", "class"))), np.split(hashes, cuts), strict=True):
                    if place[:3] != tile:
                        done += links(classes, found) if found else []
                        tile, classes, found = place[:3], [], []
                    classes.append(place[3])
                    found.append(own)
            yield _pairs_batch(done)
        yield _pairs_batch(links(classes, found) if found else [])

    rows = tiles.join(texts, "node").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return rows.select("key", "i", "j", "class", "text").mapInArrow(compare, "a long, b long")


def _pairs_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those pairs whose texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text_a"):
            for part in text_chunks([batch], "text_b"):
                enough = similarities(text_bytes(part.column("text_a")), text_bytes(part.column("text_b"))) >= similarity
                yield part.select(["a", "b"]).filter(pa.array(enough))

    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}")), end)
    return pairs.mapInArrow(compare, "a long, b long")


def _with_classes(nodes: DataFrame, col: str, components: DataFrame) -> DataFrame:
    """Add the ``class`` of the node in ``col``: its component, or itself if it has no links."""
    found = components.select(F.col("node").alias(col), "component")
    return nodes.join(found, col, "left").withColumn("class", F.coalesce("component", col)).drop("component")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Put documents into classes that are linked by a similarity of at least ``similarity``.

    Returns one row for each input row: ``id_col``, ``class_id`` (the largest id of
    its class), ``class_size``, ``kept`` (true for one row of each class, with that
    id) and ``t1`` and ``t2``, which identify the text.

    * Equal texts are always in one class, also null and empty ones, which count as equal.
    * Texts without words are similar only to equal texts.
    * Of repeated rows one stays at most.  A null id is smaller than any other.
    """
    shared_root(docs.sparkSession)
    rows = _signed(docs, id_col, text_col).checkpoint()
    firsts = rows.groupBy("t1", "t2").agg(F.min("row").alias("node"))
    nodes = rows.where("bands is not null").select(F.col("row").alias("node"), "bands").join(firsts.select("node"), "node", "left_semi")
    pairs = _with_leaders(nodes)
    wanted = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    wanted = rows.join(wanted, F.col("row") == F.col("node")).select("node", F.xxhash64("id").alias("id_hash"), "t1", "t2")
    texts = docs.select(F.xxhash64(id_col).alias("id_hash"), F.col(text_col).alias("text")).withColumns(_text_key("text"))
    texts = texts.join(wanted.hint("shuffle_hash"), ["id_hash", "t1", "t2"]).select("node", "text").checkpoint()
    led = _with_classes(nodes, "node", connected_components(_similar(pairs, texts, similarity))).checkpoint()
    links = _links_between_classes(_tiles(led), texts, similarity)
    classes = _with_classes(led.select("node", F.col("class").alias("led")), "led", connected_components(links)).select("node", "class")
    member = rows.select("id", "t1", "t2", "row").join(firsts, ["t1", "t2"]).join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    totals = member.groupBy("class").agg(
        F.max("id").alias("class_id"), F.count("*").alias("class_size"), F.coalesce(F.max_by("row", "id"), F.max("row")).alias("keep_row")
    )
    return member.join(totals, "class").select(
        F.col("id").alias(id_col), "class_id", "class_size", (F.col("row") == F.col("keep_row")).alias("kept"), "t1", "t2"
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one document of each class, unchanged and with all its columns."""
    kept = near_copies(docs, id_col, text_col, **options).where("kept").select(F.xxhash64(id_col).alias("id_hash"), "t1", "t2")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64(id_col).alias("id_hash"), *(v.alias(k) for k, v in _text_key(text_col).items()))
    left = rows.join(kept.hint("shuffle_hash"), ["id_hash", "t1", "t2"], "left_semi")
    return left.groupBy("id_hash", "t1", "t2").agg(F.first("doc").alias("doc")).select("doc.*")
