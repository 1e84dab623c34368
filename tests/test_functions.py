"""Column functions on edge cases: lenient numbers, field splitting, display text, rule."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.functions.display import fixed_decimals, percent_text
from ledgerlens.operators import metrics


def test_metric_ratios_from_counts(spark):
    rows = [(1.0, 1.0)] * 23 + [(0.0, 0.0)] * 782 + [(0.0, 1.0)] * 15 + [(1.0, 0.0)] * 65
    report = metrics.metric_report(spark.createDataFrame(rows, "label double, prediction double"))
    m = {r["metric"]: r["value"] for r in report.collect()}
    assert m["accuracy"] == 0.9096045197740112
    assert m["precision"] == 0.6052631578947368
    assert m["recall"] == 0.26136363636363635
    assert m["f1_score"] == 0.36507936507936506
    assert m["error_rate"] == 0.0903954802259887


def test_no_predicted_positives(spark):
    report = metrics.metric_report(spark.createDataFrame([(1.0, 0.0), (0.0, 0.0)], "label double, prediction double"))
    m = {r["metric"]: r["value"] for r in report.collect()}
    assert m["precision"] == 0.0 and m["recall"] == 0.0 and m["f1_score"] == 0.0


def test_display_text(spark):
    df = spark.createDataFrame([(0.9096045197740112,), (0.00005,)], "v double")
    got = df.select(fixed_decimals(F.col("v"), 4), percent_text(F.col("v"), 2)).collect()
    assert tuple(got[0]) == ("0.9096", "90.96%")
    assert tuple(got[1]) == ("0.0001", "0.01%")
