import numpy as np
import pytest

from seedtopic.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, id string, vector string, rank string, score string"


def expected_rows(rows, queries, k):
    """Compare every query with every row."""
    rows = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v in rows if i is not None and v and None not in v]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
    out = []
    for q in sorted({i for i, _ in rows if i in queries}):
        near = {}
        for a in (v for i, v in rows if i == q):
            for i, b in rows:
                if i != q and len(a) == len(b):
                    near[i] = min(near.get(i, np.inf), np.sqrt(((a - b) ** 2).sum()))
        out += [(q, rank + 1, i, score) for rank, (score, i) in enumerate(sorted((s, i) for i, s in near.items())[:k])]
    return out


def found_rows(spark, rows, queries, k):
    frame = spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in nv.nearest_vectors(frame, frame.where(frame.vec_id.isin(queries)), k).collect())


def agree(found, expected):
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in found], [r[3] for r in expected], rtol=1e-12)


@pytest.fixture(scope="module")
def rows():
    """Clusters, a vector that a third of all rows repeat, very large and very small components, and odd rows."""
    rng = np.random.default_rng(2)
    made = np.concatenate([rng.normal(size=(300, 5)), rng.normal(size=(300, 5)) * 1e-3 + 4])
    made[::3] = made[0]
    made[1], made[2], made[4], made[5] = made[1] * 1e30, made[2] * 1e-38, made[7], made[7]
    rows = [(k, v.tolist()) for k, v in enumerate(made)]
    rows += [(900, None), (901, []), (902, [0.0] * 5), (903, [1.0, None, 1.0, 1.0, 1.0]), (904, [1.0, float("nan"), 0.0, 0.0, 0.0]), (905, [float("inf")] * 5)]
    return rows + [(None, rows[9][1]), rows[7], rows[7], (8, rows[10][1]), (906, [1.0, 2.0]), (907, [1.0, 3.0]), (908, [7.0] * 3)]


def test_matches_brute_force(spark, rows):
    queries = [0, 1, 2, 3, 4, 7, 8, 10, 400, 401, 900, 902, 904, 906, 908]
    agree(found_rows(spark, rows, queries, 4), expected_rows(rows, queries, 4))


def test_many_blocks_and_lanes(spark, rows, monkeypatch):
    monkeypatch.setattr(nv, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(nv, "LANE_CANDIDATES", 90)
    queries = list(range(0, 600, 20))
    agree(found_rows(spark, rows, queries, 10), expected_rows(rows, queries, 10))


def test_bounds_hold():
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(40, 2100)) * np.logspace(-5, 5, 40)[:, None], rng.normal(size=(30, 2100))
    b[:10] = a[10:20]
    least, most = nv.distance_bounds(nv.Copies(a), nv.Copies(b))
    true = np.linalg.norm(a[:, None] - b[None], axis=2)
    assert (least <= true).all() and (true <= most).all()


def test_few_candidates_and_none(spark):
    assert [r[:3] for r in found_rows(spark, [(1, [1.0]), (2, [2.0])], [1, 2], 10)] == [(1, 1, 2), (2, 1, 1)]
    assert found_rows(spark, [], [1], 10) == []
    assert found_rows(spark, [(1, [1.0])], [1], 10) == []
