"""Flat vectors and images: validation, rescaling, labels and baseline losses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def vector_problem(col: str = "x", width: int = 784) -> Column:
    """'missing', 'length' or 'range' (checked in that order), or NULL for a valid vector."""
    x = F.col(col)
    out_of_range = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (v < 0) | (v > 1))
    return (F.when(x.isNull(), "missing")
             .when(F.size(x) != width, "length")
             .when(out_of_range, "range"))


def validate_vectors(df: DataFrame, col: str = "x", width: int = 784) -> DataFrame:
    return df.withColumn("problem", vector_problem(col, width)) \
             .withColumn("valid", F.col("problem").isNull())


def mean_vector(df: DataFrame, col: str = "x") -> list[float]:
    """Element-wise mean of equal-length vectors.

    Elements are exploded with their position and averaged per position
    (partial sums are combined map-side), so only ``width`` numbers reach
    the driver.
    """
    rows = (df.select(F.posexplode(col).alias("i", "v")).groupBy("i")
              .agg(F.avg(F.col("v").cast("double")).alias("m")).collect())
    width = len(rows)
    out = [0.0] * width
    for r in rows:
        out[r["i"]] = r["m"]
    return out


def cross_entropy_against(col: str, reference: list[float], clip: float = 1e-7) -> Column:
    """Mean binary cross-entropy of each vector against a fixed reference vector."""
    m = [min(max(v, clip), 1.0 - clip) for v in reference]
    ref = F.array(*[F.lit(float(v)) for v in m])
    terms = F.zip_with(F.col(col), ref, lambda x, p: -(x * F.log(p) + (1 - x) * F.log(1 - p)))
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) / F.size(F.col(col))


def class_balance(df: DataFrame, label: str = "label", subset: str = "subset",
                  pixels: str = "pixels", width: int = 3072) -> DataFrame:
    """Images per subset and label with their share of the subset and bad-pixel counts."""
    bad = F.col(pixels).isNull() | (F.size(pixels) != width)
    counts = df.groupBy(subset, label).agg(F.count(F.lit(1)).alias("images"),
                                           F.count_if(bad).alias("bad_pixels"))
    # One row per subset and label: the window's partitions are tiny.
    total = F.sum("images").over(Window.partitionBy(subset))
    return counts.select(subset, label, "images", (F.col("images") / total).alias("share"), "bad_pixels")
