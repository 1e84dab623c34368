"""Near-duplicate vectors against all pairs, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import components, vector_dedup

SCHEMA = "vec_id long, embedding array<double>, label int, node string"


def brute(rows):
    """Links and groups by the cosine of every pair."""
    usable = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and np.any(v) for _, v in rows]
    near = [[] for _ in rows]
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows):
            if i != j and usable[i] and usable[j] and len(a) == len(b):
                a_, b_ = np.array(a, float), np.array(b, float)
                if a_ @ b_ / (np.sqrt(a_ @ a_) * np.sqrt(b_ @ b_)) >= 0.9:
                    near[i].append(j)
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in near[i])]) for i in range(len(rows))]
    ids = lambda i: [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
    return sorted(str((rows[i][0], len(near[i]), min(ids(i), default=None))) for i in range(len(rows)))


@pytest.mark.parametrize("block", [vector_dedup.BLOCK, 7])
def test_near_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.25).tolist()) for i in range(150)]
    rows += [(200 + i, [0.5] * 8) for i in range(20)] + [(300, [7.0] * 8), (200, [0.5] * 8), (None, [0.5] * 8)]
    rows += [(400, [1.0, 0.0, 0.0, 0.0]), (401, [9.0, 3.0, 3.0, 1.0]), (402, [8.99, 3.0, 3.0, 1.0]), (403, [0.0, 0.0, 0.0, 1e-100])]  # 401: exactly 0.9
    rows += [(500, None), (501, []), (502, [0.0] * 8), (503, [None] + [1.0] * 7), (504, [float("nan")] * 8), (505, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(3)
    got = vector_dedup.near_vectors(table).collect()
    assert sorted(str((r.vec_id, r.n_links, r.component_id)) for r in got) == brute(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_tables_without_usable_vectors(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = vector_dedup.near_vectors(spark.createDataFrame([(1, None, 1, "x"), (2, [3.0], 1, "x")], SCHEMA)).collect()
    assert sorted(tuple(r) for r in alone) == [(1, 0, 1, True), (2, 0, 2, True)]


def test_merge_follows_chains():
    group = components.merge(np.arange(8), np.array([1, 2, 6, 3, 5]), np.array([2, 3, 5, 7, 6]))
    assert group.tolist() == [0, 1, 1, 1, 4, 5, 5, 1]


def test_principal_components_take_one_pass(spark):
    """Largest first, around the origin, also for very large and very small values; one more pass finds the most frequent length."""
    given = np.random.default_rng(5).normal(size=(60, 4)) * [1, 9, 3, 5] + [2, 0, 0, 1]
    rows = [((v * 10.0 ** (200 * (i % 3 - 1))).tolist(),) for i, v in enumerate(given)] + [([1.0, 2.0],)]
    reads = spark.sparkContext.accumulator(0)

    def read(vector):
        reads.add(1)
        return vector

    table = spark.createDataFrame(rows, "vector array<double>")
    turn = vector_dedup.rotation(table.select(F.udf(read, "array<double>").asNondeterministic()("vector").alias("vector")))
    assert reads.value == 2 * len(rows)
    units = given / np.linalg.norm(given, axis=1)[:, None]
    values, axes = np.linalg.eigh(units.T @ units)
    assert np.allclose(np.abs(axes[:, ::-1].T @ turn), np.eye(4), atol=1e-9)
