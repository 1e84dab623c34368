"""Autoencoder: the loss falls, gradients do not depend on partitioning, encode/decode shapes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerlens.models import autoencoder as ae
from ledgerlens.plans import tensors


def _vectors(spark, n=60, width=16, seed=3):
    rng = np.random.default_rng(seed)
    base = (rng.random((4, width)) > 0.6).astype(float)
    rows = []
    for i in range(n):
        x = np.clip(base[i % 4] + rng.normal(0, 0.05, width), 0, 1)
        rows.append((i, x.tolist(), "test" if i % 5 == 0 else "train"))
    return spark.createDataFrame(rows, "vec_id long, x array<double>, subset string")


def test_loss_falls_and_partitioning_does_not_matter(spark):
    df = _vectors(spark)
    w1, h1 = ae.fit(df.repartition(1), width=16, code=4, epochs=15, learning_rate=0.05)
    w3, h3 = ae.fit(df.repartition(3), width=16, code=4, epochs=15, learning_rate=0.05)
    assert len(h1) == 15
    assert h1[-1][2] < h1[0][2] and h1[-1][1] < h1[0][1]
    assert all(l > 0 and np.isfinite(l) for _, a, b in h1 for l in (a, b))
    assert np.allclose(w1.flat(), w3.flat(), atol=1e-8)


def test_apply_matches_numpy(spark):
    df = _vectors(spark, n=10)
    w = ae.init_weights(16, 4, seed=1)
    out = {r.vec_id: r for r in ae.apply(df, w, width=16, code=4).collect()}
    for r in df.collect():
        x = np.asarray(r.x)[None, :]
        y = ae.decode(ae.encode(x, w), w)
        assert np.allclose(out[r.vec_id].reconstruction, y[0])
        assert np.isclose(out[r.vec_id].loss, ae.row_losses(x, y)[0])


def test_saved_network_scores_the_same(spark, tmp_path):
    df, weights = _vectors(spark, n=20), ae.init_weights(16, 4, seed=2)
    tensors.save_weights(spark, weights, str(tmp_path / "weights"))
    loaded = tensors.load_weights(spark, str(tmp_path / "weights"))
    assert np.array_equal(loaded.flat(), weights.flat()) and loaded.w1.shape == weights.w1.shape
    before, after = ({r.vec_id: r.loss for r in ae.apply(df, w, width=16, code=4).collect()} for w in (weights, loaded))
    assert before == after


def test_score_with_saved_autoencoder(spark, sf_small):
    got = tensors.score_with_saved_autoencoder(spark, sf_small).collect()
    assert len(got) == tensors.valid_vectors(spark, sf_small).where("subset = 'test'").count() > 0
    assert all(r.loss_before > 0 and np.isclose(r.loss_before, r.loss_after, rtol=1e-5) for r in got)


def test_gradients_of_partitions_are_added_up():
    """Tasks hand on one row for all the partitions that they add up, none if there are none."""
    def part(k):
        return pa.RecordBatch.from_pydict({"grad": [np.array([k, 1.0]).tobytes()], "train_loss": [k / 2], "train_n": [k], "val_loss": [0.5], "val_n": [1]})

    [got] = ae._added([part(2), part(3)])
    assert np.frombuffer(got["grad"][0].as_py()).tolist() == [5, 2]
    assert [got[c][0].as_py() for c in ("train_loss", "train_n", "val_loss", "val_n")] == [2.5, 5, 1.0, 2]
    assert list(ae._added([])) == []
