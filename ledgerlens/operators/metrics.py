"""Evaluation of binary and multiclass predictions.

Everything is computed from one aggregation over the (label, prediction)
pairs; the nine-row report is an unpivot of that single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.display import fixed_decimals, integer_text, percent_text

# Report rows in order: ordinal, metric name, whether the value is a count.
METRIC_ROWS = (
    (1, "True Positive (TP)", True),
    (2, "True Negative (TN)", True),
    (3, "False Positive (FP)", True),
    (4, "False Negative (FN)", True),
    (5, "accuracy", False),
    (6, "precision", False),
    (7, "recall", False),
    (8, "f1_score", False),
    (9, "error_rate", False),
)


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Count per observed (label, prediction) pair; empty cells are absent."""
    return df.groupBy(label, prediction).count()


def binary_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                  positive: float = 1.0, negative: float = 0.0) -> DataFrame:
    """One row of tp, tn, fp, fn; classes other than the two are not counted."""
    lab, pred = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((lab == positive) & (pred == positive)).alias("tp"),
        F.count_if((lab == negative) & (pred == negative)).alias("tn"),
        F.count_if((lab == negative) & (pred == positive)).alias("fp"),
        F.count_if((lab == positive) & (pred == negative)).alias("fn"))


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, f1_score and error_rate to a counts row.

    A zero denominator gives 0.0 for precision, recall and F1, and NULL for
    accuracy and error rate (no rows to score).
    """
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    n = tp + tn + fp + fn
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    out = counts.withColumns({
        "accuracy": F.try_divide(tp + tn, n),
        "precision": precision,
        "recall": recall,
    })
    p, r = F.col("precision"), F.col("recall")
    return out.withColumns({
        "f1_score": F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0)),
        "error_rate": F.try_divide(fp + fn, n),
    })


def metric_report(df: DataFrame, label: str = "label", prediction: str = "prediction",
                  positive: float = 1.0) -> DataFrame:
    """The nine-row report: ordinal, metric, value (counts as whole numbers)."""
    row = with_ratios(binary_counts(df, label, prediction, positive, 1.0 - positive))
    names = ("tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "f1_score", "error_rate")
    entries = [F.struct(F.lit(o).alias("ordinal"), F.lit(m).alias("metric"),
                        F.col(c).cast("double").alias("value"))
               for (o, m, _), c in zip(METRIC_ROWS, names)]
    return row.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def format_report(report: DataFrame) -> DataFrame:
    """Display text: counts in plain digits, ratios with four decimals and as percentages."""
    is_count = F.col("ordinal") <= 4
    v = F.col("value")
    return report.select(
        "ordinal", "metric",
        F.when(v.isNull(), F.lit(None)).when(is_count, integer_text(v))
         .otherwise(fixed_decimals(v, 4)).alias("decimal_text"),
        F.when(v.isNull() | is_count, F.lit(None).cast("string"))
         .otherwise(percent_text(v, 2)).alias("percent_text"))


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write ``metric,value`` CSV in report order, counts as integers."""
    text = F.when(F.col("ordinal") <= 4, F.col("value").cast("bigint").cast("string")) \
            .otherwise(F.col("value").cast("string"))
    (report.orderBy("ordinal").select("metric", text.alias("value"))
           .coalesce(1).write.mode("overwrite").option("header", True).csv(path))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> Column:
    """Share of exact matches as an aggregate expression, any number of classes."""
    return F.avg((F.col(label) == F.col(prediction)).cast("double"))


def rank_models(scores: DataFrame, by: str = "f1_score") -> DataFrame:
    """Rank model score rows by ``by`` descending, then accuracy, then name; mark the best.

    The input has one row per model, so the single-partition window is tiny.
    """
    w = Window.orderBy(F.desc_nulls_last(by), F.desc_nulls_last("accuracy"), F.asc("model"))
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("best", F.col("rank") == 1)
