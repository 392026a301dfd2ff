"""Neighbours against brute force: exact distances and order, and recall."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from revshift.llm import neighbours
from revshift.llm.neighbours import nearest, nearest_embeddings, rotated


def brute_force(rows, queries, k):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in (q for q in queries if q in usable):
        near = sorted((float(np.sqrt(((v - usable[q]) ** 2).sum())), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        out[q] = near[:k]
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_recall_on_embeddings(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).select("vec_id", "embedding").collect()]
    want = brute_force(rows, [i for i, _ in rows if i % 100 == 0], 10)
    got = {}
    for r in nearest_embeddings(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got.keys() == want.keys() and all(len(x) == 10 and x == sorted(x) for x in got.values())
    hits = [len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want]
    assert sum(hits) >= 0.95 * 10 * len(want)


def test_odd_vectors_and_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 7)
    monkeypatch.setattr(neighbours, "PROBES", 8)
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=4).round(1).tolist()) for i in range(60)] + [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(60, 90)]
    rows += [(90, None), (91, []), (92, [0.0] * 4), (93, [1.0, None, 1.0, 1.0]), (94, [1.0, float("nan"), 1.0, 1.0]), (95, [float("inf"), 1.0, 1.0, 1.0]), (96, [1.0, 2.0])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    got = {}
    for r in nearest(frame, F.col("vec_id") % 3 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got == {q: near for q, near in brute_force(rows, range(0, 97, 3), 5).items() if near}
    assert nearest(frame.limit(0), F.lit(True)).count() == 0


def test_rotation_keeps_distances():
    vectors = np.random.default_rng(1).normal(size=(5, 48))
    np.testing.assert_allclose(np.linalg.norm(rotated(vectors, 3)[0] - rotated(vectors, 3)[1]), np.linalg.norm(vectors[0] - vectors[1]))


def test_few_vectors_all_meet(spark):
    rows = [(i, np.random.default_rng(i).normal(size=64).tolist()) for i in range(9)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.score, r.vec_id) for r in got] == brute_force(rows, [0], 10)[0] and len(got) == 8


def test_recall_with_varying_lengths(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 500)  # hash them, although they are few
    draw = np.random.default_rng(9)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(3000, 64)) * draw.lognormal(0, 0.3, (3000, 1)))]
    want = brute_force(rows, range(0, 3000, 100), 10)
    got = {q: set() for q in want}
    for r in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect():
        got[r.query_id].add(r.vec_id)
    assert sum(len(got[q] & {i for _, i in near}) for q, near in want.items()) >= 0.9 * 10 * len(want)


def test_neighbours_do_not_depend_on_the_number_of_vectors(spark, monkeypatch):
    """Vectors far from a query leave its neighbours as they are, also when they fill more than a block."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 400)
    draw = np.random.default_rng(5)
    near = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(390, 64)))]
    far = [(1000 + i, (v * 1000).tolist()) for i, v in enumerate(draw.normal(size=(50, 64)))]
    few, many = (sorted(map(tuple, nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 40).collect())) for rows in (near, near + far))
    assert few == many and len(few) == 400
