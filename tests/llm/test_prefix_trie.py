import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seedtopic.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, n int"


def expected_nodes(conversations):
    """The trie by looking at every prefix of every conversation; ``conversations``: lists of (role, text) by id."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def below(prefix):
        yield prefix
        for child in children[prefix]:
            yield from below(child)

    rows = {}
    for prefix, convs in members.items():
        subtree = list(below(prefix))
        ends = sorted(c for c in convs if len(conversations[c]) == len(prefix))
        rows[min(convs), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None,
            len(convs),
            len(children[prefix]),
            sum(not children[p] for p in subtree),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return rows


def found_nodes(frame):
    rows = [tuple(r) for r in frame.collect()]
    found = {r[:2]: r[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture
def small_batches(spark):
    """Batches of a few rows, so that most nodes lie in several of them."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    yield
    spark.conf.set(name, before)


def made_up_conversations(n):
    """Invented chats: few different turns, so that many conversations start alike, and one that a third of them equals."""
    draw = random.Random(5)
    turns = [("user", ""), ("user", "hé"), ("assistant", "hello there"), ("", "x" * 40)]
    common = [turns[k % 4] for k in range(6)]
    return {c: common if c % 3 == 0 else [draw.choice(turns) for _ in range(draw.randint(1, 7))] for c in range(n)}


def as_rows(conversations):
    return [(c, k, role or None, text or None, "?", 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]


def test_nodes_match_brute_force(spark, small_batches):
    conversations = made_up_conversations(300)
    rows = as_rows(conversations)
    random.Random(1).shuffle(rows)
    paths = trie.conversation_paths(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found_nodes(trie.prefix_trie(paths)) == expected_nodes(conversations)


def test_one_batch_and_conversations_without_turns(spark):
    conversations = made_up_conversations(50) | {60: [], 61: []}
    paths = trie.conversation_paths(spark.createDataFrame(as_rows(conversations), SCHEMA))
    paths = paths.unionByName(spark.createDataFrame([(60, None), (61, bytearray())], "conv_id long, path binary"))
    assert found_nodes(trie.prefix_trie(paths)) == expected_nodes(conversations)


def test_only_conversations_without_turns(spark):
    paths = spark.createDataFrame([(4, None), (2, None)], "conv_id long, path binary")
    assert found_nodes(trie.prefix_trie(paths)) == expected_nodes({4: [], 2: []})


def test_odd_turns(spark):
    """Null numbers come first, equal rows are two turns, and rows without a conversation are left out."""
    rows = [(1, 5, "b", "two"), (1, None, "a", "one"), (1, 5, "b", "two"), (None, 1, "a", "one"), (2, None, "a", "one"), (2, None, None, None)]
    paths = trie.conversation_paths(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA))
    found = {r.conv_id: bytes(r.path) for r in paths.collect()}
    one, two = found[1][: trie.TURN_BYTES], found[1][trie.TURN_BYTES : 2 * trie.TURN_BYTES]
    assert found[1] == one + two + two
    assert sorted([found[2][: trie.TURN_BYTES], found[2][trie.TURN_BYTES :]])[0] == found[2][: trie.TURN_BYTES] and one in found[2]
    assert len(found) == 2


def test_no_conversations(spark):
    paths = trie.conversation_paths(spark.createDataFrame([], SCHEMA))
    assert trie.prefix_trie(paths).collect() == []


def test_long_conversation(spark):
    """Thousands of turns that two conversations share."""
    turns = [("user", str(k)) for k in range(3000)]
    rows = as_rows({7: turns, 8: [*turns, ("user", "end")]})
    found = trie.prefix_trie(trie.conversation_paths(spark.createDataFrame(rows, SCHEMA)))
    assert found.count() == 3002
    top = found.where("depth = 0").first()
    assert (top.n_leaves, top.saved_tokens) == (1, sum(len(t) for _, t in turns))
    assert found.where(F.col("parent_conv_id") != 7).count() == 0
