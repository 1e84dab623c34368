"""Reproducible train/test splits and cross-validation folds.

Every split is a function of a seed and the row key only, never of row
order or partitioning, so re-running on a repartitioned table, or after a
lost executor recomputes a partition, gives the same assignment.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def key_bucket(key: str | Column, seed: int = 42, buckets: int = 10000) -> Column:
    """First 8 hex digits of MD5('<seed>:<key>') as an unsigned number, modulo ``buckets``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def keyed_random_split(df: DataFrame, key: str, test_share: float = 0.3, seed: int = 42,
                       out: str = "subset") -> DataFrame:
    """Label rows 'test' when their key bucket is in the top ``test_share``."""
    threshold = int(round((1.0 - test_share) * 10000))
    return df.withColumn(out, F.when(key_bucket(key, seed) >= threshold, "test").otherwise("train"))


def _hash_order(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key))


# Rows per hash range that one ranking task is meant to hold at most.
ROWS_PER_RANGE = 1_000_000


def range_bits(rows: int, rows_per_range: int = ROWS_PER_RANGE) -> int:
    """Bits of the hash that cut ``rows`` rows into ranges of about ``rows_per_range``."""
    return min(30, max(12, math.ceil(math.log2(max(rows, 1) / rows_per_range))))


def hash_rank(df: DataFrame, key: str, seed: int = 42, by: Sequence[str] = (),
              bucket_bits: int | None = None, out: str = "hash_rank") -> DataFrame:
    """0-based rank of each row within its ``by`` group, in seeded hash order.

    No window spans a whole group: rows are cut into 2**bucket_bits ranges of
    the hash, each range is ranked on its own, and the per-range counts (a
    table of at most groups x 2**bucket_bits rows) give each range its offset.
    A hot group is thereby spread over thousands of tasks. By default the
    number of ranges grows with the table so that a range holds at most about
    a million rows.
    """
    by = list(by)
    if bucket_bits is None:
        bucket_bits = range_bits(df.count())
    h = _hash_order(key, seed)
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
    counts = keyed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*by, "_b").orderBy("_h", key)
    ranked = keyed.withColumn("_rn", F.row_number().over(inner) - 1)
    join_keys = by + ["_b"]
    cond = [ranked[c].eqNullSafe(offsets[c]) for c in join_keys]
    joined = ranked.join(offsets, cond, "inner")
    keep = [ranked[c] for c in df.columns]
    return joined.select(*keep, (F.col("_off") + F.col("_rn")).alias(out))


def exact_split(df: DataFrame, key: str, test_size: float = 0.3, seed: int = 42,
                out: str = "subset") -> DataFrame:
    """Shuffled split with exactly ceil(test_size * n) 'test' rows."""
    n = df.count()
    ranked = hash_rank(df, key, seed, bucket_bits=range_bits(n))
    k = int(-(-n * round(test_size * 1_000_000) // 1_000_000))
    return ranked.withColumn(out, F.when(F.col("hash_rank") < k, "test").otherwise("train")) \
                 .drop("hash_rank")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42,
                     out: str = "fold") -> DataFrame:
    """Assign folds 0..k-1 so that within every class the fold sizes differ by at most 1."""
    ranked = hash_rank(df, key, seed, by=[label])
    return ranked.withColumn(out, (F.col("hash_rank") % k).cast("int")).drop("hash_rank")
