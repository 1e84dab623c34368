"""Convolutional classifier and recurrent forecaster: exact gradients and learning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.models import convnet
from ledgerlens.plans import tensors


def _numeric_grad(loss, theta, eps=1e-6):
    out = np.zeros_like(theta)
    for i in range(len(theta)):
        a, b = theta.copy(), theta.copy()
        a[i] += eps
        b[i] -= eps
        out[i] = (loss(a) - loss(b)) / (2 * eps)
    return out


def test_convnet_gradient_is_exact():
    s = convnet.Shapes(height=10, width=10, channels=2, classes=3, filters1=3, filters2=4, dense=5)
    theta = s.init(1)
    rng = np.random.default_rng(0)
    x, y = rng.random((4, 10, 10, 2)), np.array([0, 1, 2, 1])
    g, _ = convnet.gradients(x, y, s.unpack(theta, np.float64), s)

    def loss(t):
        p = convnet.forward(x, s.unpack(t, np.float64))
        return -np.log(p[np.arange(4), y]).sum()

    assert np.allclose(g, _numeric_grad(loss, theta), atol=1e-6)


def test_equal_largest_pixels_share_the_gradient():
    """Plain areas have several largest values in a field; an odd last row or column has no part in pooling."""
    x = np.array([[1, 1, 9], [0, 1, 9], [9, 9, 9]], np.float32).reshape(1, 3, 3, 1)
    pooled = convnet._pool(x)
    assert pooled.ravel().tolist() == [1]
    back = convnet._pool_back(np.full_like(pooled, 3), pooled, x)
    assert back.reshape(3, 3).tolist() == [[1, 1, 0], [0, 1, 0], [0, 0, 0]]


def test_image_classifier_beats_majority(spark, sf_mid):
    scored = tensors.classify_images(spark, sf_mid)
    rows = scored.collect()
    assert rows and all(abs(sum(r.probabilities) - 1) < 1e-6 for r in rows)
    assert all(r.predicted == int(np.argmax(r.probabilities)) for r in rows)
    score = tensors.categorical_scores(spark, sf_mid).first()
    labels = spark.read.parquet(f"{sf_mid}/image_tensors.parquet").where(
        "subset = 'test' AND label IS NOT NULL AND size(pixels) = 3072").groupBy("label").count().collect()
    majority = max(r["count"] for r in labels) / sum(r["count"] for r in labels)
    assert 0 <= score.accuracy <= 1 and score.accuracy > majority
