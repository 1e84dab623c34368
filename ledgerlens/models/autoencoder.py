"""A dense autoencoder (input -> ReLU code -> sigmoid output) fitted with Spark.

Each optimisation step is one Spark job: the current weights are broadcast,
every partition computes the summed gradient of the mean binary
cross-entropy over its rows with NumPy (rows arrive as Arrow batches), and
the per-partition sums are added up by a few tasks, so only weights
and gradients — never data rows — reach the driver. The same job also sums
the training and validation losses for the current weights. Adam updates the
weights on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .distributed import lists, matrix, slices, stored_batches

_EPS = 1e-7
#: Vectors that a task computes with at a time; each takes about ten arrays of its width.
SLICE_ROWS = 128
#: Tasks that add up the partitions' gradients before the driver does.
SUMS = 4


@dataclass
class Weights:
    w1: np.ndarray  # width x code
    b1: np.ndarray
    w2: np.ndarray  # code x width
    b2: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([self.w1.ravel(), self.b1, self.w2.ravel(), self.b2])

    @staticmethod
    def from_flat(v: np.ndarray, width: int, code: int) -> "Weights":
        i = 0
        w1 = v[i:i + width * code].reshape(width, code); i += width * code
        b1 = v[i:i + code]; i += code
        w2 = v[i:i + code * width].reshape(code, width); i += code * width
        b2 = v[i:i + width]
        return Weights(w1, b1, w2, b2)


def init_weights(width: int, code: int, seed: int = 42) -> Weights:
    """Glorot-uniform kernels, zero biases."""
    rng = np.random.default_rng(seed)
    lim = math.sqrt(6.0 / (width + code))
    return Weights(rng.uniform(-lim, lim, (width, code)), np.zeros(code),
                   rng.uniform(-lim, lim, (code, width)), np.zeros(width))


def encode(x: np.ndarray, w: Weights) -> np.ndarray:
    return np.maximum(x @ w.w1 + w.b1, 0.0)


def decode(h: np.ndarray, w: Weights) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-(h @ w.w2 + w.b2)))


def row_losses(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Mean binary cross-entropy per row."""
    y = np.clip(y, _EPS, 1 - _EPS)
    return -(x * np.log(y) + (1 - x) * np.log(1 - y)).mean(axis=1)


def _partition_sums(width: int, code: int, bc, learn: bool):
    """Per-partition loss sums for the broadcast weights and, to ``learn``, the gradient of the training rows."""
    def run(batches):
        w = Weights.from_flat(bc.value, width, code)
        grad = np.zeros(len(bc.value) if learn else 0)
        tl = vl = 0.0
        tn = vn = 0
        for batch in slices(batches, SLICE_ROWS):
            x = matrix(batch["x"])
            train = batch["subset"].to_numpy(zero_copy_only=False) == "train"
            pre = x @ w.w1 + w.b1
            h = np.maximum(pre, 0.0)
            y = decode(h, w)
            losses = row_losses(x, y)
            tl += float(losses[train].sum()); tn += int(train.sum())
            vl += float(losses[~train].sum()); vn += int((~train).sum())
            if learn and train.any():
                xs, hs, pres = x[train], h[train], pre[train]
                dz = (y[train] - xs) / width
                dh = (dz @ w.w2.T) * (pres > 0)
                grad += np.concatenate([(xs.T @ dh).ravel(), dh.sum(0), (hs.T @ dz).ravel(), dz.sum(0)])
        yield pa.RecordBatch.from_pydict({"grad": [grad.tobytes()], "train_loss": [tl], "train_n": [tn],
                                          "val_loss": [vl], "val_n": [vn]})
    return run


def _added(batches):
    """The sums of several partitions as one row."""
    total = None
    for batch in batches:
        for row in batch.to_pylist():
            row["grad"] = np.frombuffer(row["grad"])
            total = row if total is None else {c: total[c] + row[c] for c in row}
    if total:
        yield pa.RecordBatch.from_pydict({c: [v.tobytes() if c == "grad" else v] for c, v in total.items()})


def fit(vectors: DataFrame, width: int = 784, code: int = 32, epochs: int = 50,
        learning_rate: float = 0.01, batch_rows: int = 65536, seed: int = 42):
    """Fit on rows with subset 'train', validate on 'test'.

    ``vectors`` has ``x`` (array of ``width`` values in [0, 1]) and
    ``subset``. An epoch is ceil(rows / batch_rows) Adam steps over
    hash-assigned mini-batches, each of which reads its own rows only.
    Returns the weights and a list of ``(epoch, train_loss, val_loss)``,
    the losses over all rows after that epoch.
    """
    spark = vectors.sparkSession
    data, batches = stored_batches(vectors.select("x", "subset"), ["x"], batch_rows, seed)
    w = init_weights(width, code, seed)
    theta = w.flat()
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    b1, b2 = 0.9, 0.999
    t = 0
    history = []
    schema = "grad binary, train_loss double, train_n long, val_loss double, val_n long"

    def step(rows, learn=True):
        bc = spark.sparkContext.broadcast(theta)
        try:
            parts = rows.mapInArrow(_partition_sums(width, code, bc, learn), schema)
            found = parts.repartition(SUMS).mapInArrow(_added, schema).collect()
            g = sum((np.frombuffer(r["grad"]) for r in found), np.zeros(theta.size if learn else 0))
            tl, tn, vl, vn = (sum(r[c] for r in found) for c in ("train_loss", "train_n", "val_loss", "val_n"))
        finally:
            bc.destroy()
        return g / max(tn, 1), float(tl / max(tn, 1)), float(vl / vn if vn else "nan")

    def update(g):
        nonlocal theta, m, v, t
        t += 1
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        mh, vh = m / (1 - b1 ** t), v / (1 - b2 ** t)
        theta = theta - learning_rate * mh / (np.sqrt(vh) + 1e-7)

    for epoch in range(1, epochs + 1):
        for b in range(batches):
            g, *losses = step(data if batches == 1 else data.where(F.col("batch") == b))
            if batches == 1 and epoch > 1:
                # A pass over all rows also scores the weights left by the previous epoch.
                history.append((epoch - 1, *losses))
            update(g)
        if batches > 1 or epoch == epochs:
            _, *losses = step(data, learn=False)
            history.append((epoch, *losses))
    return Weights.from_flat(theta, width, code), history


def apply(vectors: DataFrame, weights: Weights, width: int = 784, code: int = 32,
          key: str = "vec_id") -> DataFrame:
    """Each vector's code, reconstruction and reconstruction loss."""
    bc = vectors.sparkSession.sparkContext.broadcast(weights.flat())

    def run(batches):
        w = Weights.from_flat(bc.value, width, code)
        for batch in slices(batches, SLICE_ROWS):
            x = matrix(batch["x"])
            h = encode(x, w)
            y = decode(h, w)
            yield pa.RecordBatch.from_pydict({key: batch[key], "code": lists(h), "reconstruction": lists(y),
                                              "loss": row_losses(x, y)})

    return vectors.select(key, "x").mapInArrow(
        run, f"{key} long, code array<double>, reconstruction array<double>, loss double")
