"""Approximate nearest vectors against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, `extra.column` int"


def brute_force(rows, queries, k):
    """Ids and scores of the k nearest of all rows but the query's own, ties to smaller ids."""
    ids = np.array([i for i, *_ in rows])
    width = max(len(v) for _, v, *_ in rows)
    data = np.array([np.pad(np.asarray(v, np.float32).astype(np.float64), (0, width - len(v))) for _, v, *_ in rows])
    found = {}
    for q in queries:
        scores = data @ data[np.flatnonzero(ids == q)[0]]
        found[q] = [(int(ids[i]), scores[i]) for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
    return found


def searched(spark, rows, **settings):
    out = {}
    found = neighbours.search(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 20 == 0, **settings)
    for r in sorted(found.collect()):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_recall_over_several_segments(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(6000, 24)) * rng.uniform(0.5, 1.5, size=(6000, 1))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    found = searched(spark, rows, k=20, segment_nodes=2500)
    expected = brute_force(rows, found, 20)
    assert len(found) == 300
    share = np.mean([len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 20 for q in found])
    assert share >= 0.95
    for q, hits in found.items():
        for i, score in hits:
            assert score == pytest.approx(float(np.float32(data[q]).astype(float) @ np.float32(data[i]).astype(float)), abs=1e-12)


def test_odd_rows_and_many_equal_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [1.0, 2.0, 0.5], 0) for i in range(1000, 1040)] + [(i, rng.normal(size=3).tolist(), 0) for i in range(15)]
    rows += [(20, [0.5, 0.5], 0), (20, [0.5, 0.5], 1)]
    unusable = [(40, None, 0), (60, [0.0, 0.0, 0.0], 0), (80, [1.0, None, 0.0], 0), (100, [float("nan"), 1.0, 1.0], 0), (120, [float("inf"), 1.0, 1.0], 0), (None, [9.0, 9.0, 9.0], 0)]
    found = searched(spark, rows + unusable, k=6)
    expected = brute_force([r for r in rows if r[2] == 0], found, 6)
    assert set(found) == {0, 20, 1000, 1020}
    for q in found:
        assert [i for i, _ in found[q]] == [i for i, _ in expected[q]]
    assert found[1000][0][0] == 1001


def test_few_and_no_rows(spark):
    assert searched(spark, [(0, [1.0], 0)]) == {}
    assert searched(spark, [(0, [1.0], 0), (1, [-2.0], 0)]) == {0: [(1, -2.0)]}
    assert neighbours.search(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0
