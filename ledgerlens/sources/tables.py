"""Parquet tables of a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def bank_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_records")


def bank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_lines")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "balance_history")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_vectors")


def image_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_tensors")


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a small scan over all cores before CPU-heavy per-row work.

    A table stored as one small file (one Parquet row group) is read by one
    task; JSON parsing, line splitting or network training on it would then
    use a single core. Inputs that already have at least as many partitions
    as the cluster has cores are returned unchanged, so large tables pay no
    extra shuffle. Apply it to a scan (with filters and projections), not
    after a shuffle: finding the partition count of a plan with exchanges
    would run them.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def laid_out(df: DataFrame, key: str, rows: int = 1_000_000, least: int = 8) -> DataFrame:
    """Rows dealt by a hash of ``key`` and sorted by it, about ``rows`` to a partition, in ``least`` partitions or more.

    Tree learners sample by partition and row, so a layout that depends only
    on the data gives the same model on any number of cores.
    """
    partitions = max(least, -(-df.count() // rows))
    return df.repartition(partitions, key).sortWithinPartitions(key)
