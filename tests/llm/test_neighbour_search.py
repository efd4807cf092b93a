"""Neighbour search against brute force over built vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import neighbour_search as search

SCHEMA = "vec_id long, embedding array<float>, part int, score string, query boolean"


def table(spark, vectors, first=0):
    rows = [(i + first, None if v is None else [None if x is None else float(x) for x in v], 1, "s", None) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(ids, vectors, every, k):
    """Each query's k nearest, larger products first, then smaller ids."""
    vectors = np.asarray(vectors, np.float32).astype(np.float64)
    out = {}
    for i, q in zip(ids, vectors):
        if i % every == 0:
            scores = [sum(float(a) * float(b) for a, b in zip(q, v)) for v in vectors]
            out[i] = sorted(((j, s) for j, s in zip(ids, scores) if j != i), key=lambda x: (-x[1], x[0]))[:k]
    return out


def found(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r["rank"]
    return out


def test_small_tables_are_searched_whole(spark):
    # Whole numbers make exact ties; a third of the rows are copies of one vector.
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (120, 4))
    vectors[::3] = [1, 2, 0, 1]
    vectors[~vectors.any(axis=1)] = 1
    got = found(search.nearest_neighbours(table(spark, vectors).repartition(4), F.col("vec_id") % 5 == 0))
    assert got == brute_force(range(120), vectors, 5, 20)


def test_odd_vectors_take_no_part(spark):
    good = [[1, 0], [0.5, 0.5], [2, 1], [-1, 3]]
    odd = [None, [], [0, 0], [None, 1], [float("nan"), 1], [float("inf"), 1], [1, 2, 3]]
    rows = table(spark, good).unionByName(table(spark, odd, first=4))
    rows = rows.unionByName(table(spark, [[9, 9]]).withColumn("vec_id", F.lit(None).cast("long")))
    got = found(search.nearest_neighbours(rows, F.col("vec_id") % 1 == 0))
    assert got == brute_force(range(4), good, 1, 20)
    assert search.nearest_neighbours(rows.where("false"), F.lit(True)).collect() == []
    assert search.nearest_neighbours(table(spark, [None, [0, 0]]), F.lit(True)).collect() == []
    assert search.nearest_neighbours(table(spark, good[:1]), F.lit(True)).collect() == []


@pytest.mark.parametrize("spread", [0.3, 5.0])
def test_recall_of_many_rows(spark, monkeypatch, spread):
    """Clear groups need few visits, vectors without structure many; both reach the recall."""
    monkeypatch.setattr(search, "PART_ROWS", 400)
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(40, 24))[rng.integers(0, 40, 8000)] + spread * rng.normal(size=(8000, 24))).astype(np.float32)
    router = search.fit_router(vectors[:4000], 8000, 20)
    assert len(router.outward_bias) > 1 and (router.visits <= 3 or spread > 1)
    got = found(search.nearest_neighbours(table(spark, vectors.tolist()), F.col("vec_id") % 100 == 0))
    want = brute_force(range(8000), vectors, 100, 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len(dict(got[i]).keys() & dict(want[i]).keys()) / 20 for i in want]) >= 0.9


def test_parts_are_balanced():
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(1000, 8))
    links = search.nearest_rows(rows, rows, 11)
    start = search.halved(rows, 7, rng)
    part = search.cut_graph(links, start, 7)
    assert np.bincount(start, minlength=7).max() - np.bincount(start, minlength=7).min() <= 2
    assert np.bincount(part, minlength=7).max() <= np.ceil(1.1 * 1000 / 7)
    assert (part[links] == part[:, None]).mean() > (start[links] == start[:, None]).mean()
