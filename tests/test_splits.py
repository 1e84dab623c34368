"""Splits and folds: exact sizes, balance within classes, stability under repartitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import splits
from ledgerlens.plans import records


def test_exact_split_size_and_stability(spark, sf_mid):
    df = records.exact_test_split(spark, sf_mid)
    n = df.count()
    assert df.where("subset = 'test'").count() == -(-3 * n // 10)
    again = splits.exact_split(spark.read.parquet(f"{sf_mid}/bank_records.parquet").select("record_id")
                               .repartition(7), "record_id", 0.3, 42)
    assert sorted(df.collect()) == sorted(again.collect())


def test_folds_balanced_per_class(spark, odd_dir):
    df = records.stratified_folds(spark, odd_dir)
    y = spark.read.parquet(f"{odd_dir}/bank_records.parquet").select("record_id", "y")
    sizes = df.join(y, "record_id").groupBy("y", "fold").count().collect()
    per_class = {}
    for r in sizes:
        per_class.setdefault(r["y"], []).append(r["count"])
    for y_value, counts in per_class.items():
        full = counts + [0] * (5 - len(counts))
        assert max(full) - min(full) <= 1, y_value


def test_hash_rank_is_dense_per_group(spark):
    rows = [(i, "hot" if i % 3 else "cold") for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, g string")
    ranked = splits.hash_rank(df, "k", 7, by=["g"], bucket_bits=4)
    for r in ranked.groupBy("g").agg(F.min("hash_rank").alias("lo"), F.max("hash_rank").alias("hi"),
                                     F.count_distinct("hash_rank").alias("n"), F.count("*").alias("c")).collect():
        assert r["lo"] == 0 and r["hi"] == r["c"] - 1 and r["n"] == r["c"]
