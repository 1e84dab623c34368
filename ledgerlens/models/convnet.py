"""A small convolutional image classifier trained side by side on shards of the images.

Layers: 3x3 convolution with 32 filters and ReLU, 2x2 max pooling, 3x3
convolution with 64 filters and ReLU, 2x2 max pooling, flatten, dense 64
with ReLU, dense softmax over the classes. Pixels are read as
height x width x channels, row by row with the channel last, divided by 255.
The NumPy forward and backward passes run inside Spark tasks; see
``distributed`` for how training is distributed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from .distributed import dealt, descend, glorot, matrix


class Shapes:
    def __init__(self, height: int = 32, width: int = 32, channels: int = 3, classes: int = 10,
                 filters1: int = 32, filters2: int = 64, dense: int = 64):
        self.h, self.w, self.c, self.k = height, width, channels, classes
        self.f1, self.f2, self.d = filters1, filters2, dense
        h1, w1 = (height - 2) // 2, (width - 2) // 2
        self.h2, self.w2 = (h1 - 2) // 2, (w1 - 2) // 2
        self.flat = self.h2 * self.w2 * filters2
        self.parts = [("k1", (3, 3, channels, filters1)), ("b1", (filters1,)),
                      ("k2", (3, 3, filters1, filters2)), ("b2", (filters2,)),
                      ("w3", (self.flat, dense)), ("b3", (dense,)),
                      ("w4", (dense, classes)), ("b4", (classes,))]

    def unpack(self, theta: np.ndarray, dtype=np.float32) -> dict[str, np.ndarray]:
        out, i = {}, 0
        for name, shape in self.parts:
            n = int(np.prod(shape))
            out[name] = theta[i:i + n].reshape(shape).astype(dtype)
            i += n
        return out

    def init(self, seed: int = 42) -> np.ndarray:
        rng = np.random.default_rng(seed)
        p = {"k1": glorot(rng, (3, 3, self.c, self.f1), 9 * self.c, 9 * self.f1),
             "k2": glorot(rng, (3, 3, self.f1, self.f2), 9 * self.f1, 9 * self.f2),
             "w3": glorot(rng, (self.flat, self.d), self.flat, self.d),
             "w4": glorot(rng, (self.d, self.k), self.d, self.k)}
        return np.concatenate([(p[n] if n in p else np.zeros(s)).ravel() for n, s in self.parts])


def _cols(x: np.ndarray) -> np.ndarray:
    """3x3 patches of NHWC input as rows (kh, kw, channel order)."""
    n, h, w, c = x.shape
    # Three neighbours lie side by side in memory, so each line of a patch is copied in one piece.
    lines = np.lib.stride_tricks.sliding_window_view(x.reshape(n, h, w * c), 3 * c, axis=2)[:, :, ::c]
    cols = np.empty((n, h - 2, w - 2, 3, 3 * c), x.dtype)
    for i in range(3):
        cols[:, :, :, i] = lines[:, i:i + h - 2]
    return cols.reshape(-1, 9 * c)


def _conv(x, k):
    n, h, w, _ = x.shape
    cols = _cols(x)
    return (cols @ k.reshape(-1, k.shape[-1])).reshape(n, h - 2, w - 2, -1), cols


def _conv_back(dout, k, x_shape):
    n, h, w, c = x_shape
    d2 = dout.reshape(-1, k.shape[-1])
    dx = np.zeros(x_shape, dtype=dout.dtype)
    for i in range(3):
        dline = (d2 @ k[i].reshape(-1, k.shape[-1]).T).reshape(n, h - 2, w - 2, 3, c)
        for j in range(3):
            dx[:, i:i + h - 2, j:j + w - 2] += dline[:, :, :, j]
    return dx


def _corners(x):
    """The four values of each 2x2 field, as views; an odd last row or column is left out."""
    h, w = x.shape[1] // 2 * 2, x.shape[2] // 2 * 2
    return [x[:, i:h:2, j:w:2] for i in (0, 1) for j in (0, 1)]


def _pool(x):
    a, b, c, d = _corners(x)
    return np.maximum(np.maximum(a, b), np.maximum(c, d))


def _pool_back(dm, m, x):
    """Gradient of the pooled values ``m`` of ``x``; equal largest values share it."""
    largest = [corner == m for corner in _corners(x)]
    a, b, c, d = (hit.view(np.int8) for hit in largest)
    equal = a + b + c + d
    if equal.max(initial=1) > 1:
        dm = (dm / equal).astype(dm.dtype)
    dx = np.zeros_like(x)
    for out, hit in zip(_corners(dx), largest):
        np.multiply(dm, hit, out=out)
    return dx


def forward(x: np.ndarray, p: dict, keep: bool = False):
    # The largest value stays the largest with the bias added and after ReLU, so both wait until after pooling.
    c1, cols1 = _conv(x, p["k1"])
    m1 = _pool(c1)
    r1 = np.maximum(m1 + p["b1"], 0)
    c2, cols2 = _conv(r1, p["k2"])
    m2 = _pool(c2)
    r2 = np.maximum(m2 + p["b2"], 0)
    f = r2.reshape(len(x), -1)
    a3 = f @ p["w3"] + p["b3"]
    h3 = np.maximum(a3, 0)
    z = h3 @ p["w4"] + p["b4"]
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    probs = e / e.sum(axis=1, keepdims=True)
    if not keep:
        return probs
    return probs, (c1, cols1, m1, r1, c2, cols2, m2, r2, f, a3, h3)


def gradients(x: np.ndarray, labels: np.ndarray, p: dict, shapes: Shapes):
    """Summed gradient and summed cross-entropy of a batch."""
    probs, (c1, cols1, m1, r1, c2, cols2, m2, r2, f, a3, h3) = forward(x, p, True)
    n = len(x)
    onehot = np.zeros_like(probs)
    onehot[np.arange(n), labels] = 1
    loss = float(-np.log(np.clip(probs[np.arange(n), labels], 1e-7, 1.0)).sum())
    dz = probs - onehot
    dw4, db4 = h3.T @ dz, dz.sum(0)
    da3 = (dz @ p["w4"].T) * (a3 > 0)
    dw3, db3 = f.T @ da3, da3.sum(0)
    dm2 = (da3 @ p["w3"].T).reshape(r2.shape) * (r2 > 0)
    dc2 = _pool_back(dm2, m2, c2)
    dk2, db2 = cols2.T @ dc2.reshape(-1, shapes.f2), dm2.sum((0, 1, 2))
    dm1 = _conv_back(dc2, p["k2"], r1.shape) * (r1 > 0)
    dc1 = _pool_back(dm1, m1, c1)
    dk1, db1 = cols1.T @ dc1.reshape(-1, shapes.f1), dm1.sum((0, 1, 2))
    grads = {"k1": dk1, "b1": db1, "k2": dk2, "b2": db2, "w3": dw3, "b3": db3, "w4": dw4, "b4": db4}
    return np.concatenate([grads[name].astype(np.float64).ravel() for name, _ in shapes.parts]), loss


def _images(pdf, shapes: Shapes) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype=np.float32) for v in pdf["pixels"]]) / np.float32(255.0)
    return x.reshape(len(pdf), shapes.h, shapes.w, shapes.c)


def fit(images: DataFrame, epochs: int = 10, batch_rows: int = 64, learning_rate: float = 0.001,
        seed: int = 42, shapes: Shapes | None = None, chunk: int = 64):
    """Fit on rows with ``pixels`` and ``label``; returns the flat parameters.

    Each epoch is one Spark job that takes every image once, in mini-batches
    of ``batch_rows``; see ``distributed.descend``. Gradients are computed for
    ``chunk`` images at a time.
    """
    shapes = shapes or Shapes()

    def gradient(batch, theta):
        p, g = shapes.unpack(theta), np.zeros(theta.shape)
        for s in range(0, batch.num_rows, chunk):
            part = batch.slice(s, chunk)
            x = matrix(part["pixels"], np.float32) / np.float32(255.0)
            g += gradients(x.reshape(-1, shapes.h, shapes.w, shapes.c), part["label"].to_numpy(), p, shapes)[0]
        return g

    data = dealt(images.select("img_id", "pixels", "label"), ["img_id"], batch_rows, seed).persist()
    try:
        return descend(data, shapes.init(seed), gradient, epochs, batch_rows, learning_rate)
    finally:
        data.unpersist()


def predict(images: DataFrame, theta: np.ndarray, shapes: Shapes | None = None,
            key: str = "img_id", chunk: int = 64) -> DataFrame:
    """Class probabilities and the first most likely class for each image."""
    import pandas as pd

    shapes = shapes or Shapes()
    bc = images.sparkSession.sparkContext.broadcast(theta)

    def run(frames):
        p = shapes.unpack(bc.value)
        for pdf in frames:
            for s in range(0, len(pdf), chunk):
                part = pdf.iloc[s:s + chunk]
                if not len(part):
                    continue
                probs = forward(_images(part, shapes), p).astype(np.float64)
                probs = probs / probs.sum(axis=1, keepdims=True)
                yield pd.DataFrame({key: part[key].to_numpy(), "probabilities": list(probs),
                                    "predicted": probs.argmax(axis=1).astype(np.int32)})

    return images.select(key, "pixels").mapInPandas(
        run, f"{key} long, probabilities array<double>, predicted int")
