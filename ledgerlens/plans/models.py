"""Model jobs over ``bank_records``: train, report, compare, save, load and serve.

Reports have the nine rows of the rule metric report and are also written
as ``metric,value`` CSV files under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..models import education, subscription as sub
from ..operators import clean, features, metrics, profile
from ..schema import CATEGORICAL_FIELDS, KEY_FIELD, NUMERIC_FIELDS
from ..session import scratch_path
from ..sources.tables import bank_records


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    _, report = sub.train_and_report(bank_records(spark, data_dir), name)
    metrics.write_report_csv(report, scratch_path(spark, f"{name}_metrics"))
    return report


def train_decision_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 Gini tree predicting y; nine hold-out metrics (70/30, seed 42)."""
    return _report(spark, data_dir, "decision_tree")


def train_random_forest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-tree forest predicting y; nine hold-out metrics (70/30, seed 42)."""
    return _report(spark, data_dir, "random_forest")


def train_logistic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised logistic regression on sixteen fixed features; nine metrics (80/20, seed 1234)."""
    return _report(spark, data_dir, "logistic_regression")


def predict_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record complete in the tree's features, scored by the trained tree."""
    records = bank_records(spark, data_dir)
    data = sub.with_split(sub.complete_records(records), 0.3, 42)
    cats = sub.screened_categories(data)
    model = sub.fit(data.where("subset = 'train'"), "decision_tree", cats)
    return sub.score(model, sub.scorable_records(model, records)).select(KEY_FIELD, "probability", "prediction")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree, forest and logistic models ranked by F1 on one shared test set."""
    _, table = sub.compare(bank_records(spark, data_dir))
    return table


def save_best_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    """Train and compare the models, then save the best pipeline; returns it and its folder."""
    models, table = sub.compare(bank_records(spark, data_dir))
    best = table.where("best").first()["model"]
    path = scratch_path(spark, f"model_{best}")
    models[best].write().save(path)
    return models[best], path


def save_and_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best model saved with its preparation and loaded back; both score every record complete in its features."""
    model, path = save_best_model(spark, data_dir)
    loaded = PipelineModel.load(path)
    records = sub.scorable_records(model, bank_records(spark, data_dir))
    before = sub.score(model, records).select(*records.columns, F.col("prediction").alias("prediction_before"))
    return sub.score(loaded, before).select(KEY_FIELD, "prediction_before", F.col("prediction").alias("prediction_after"))


def train_education_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of a 100-tree forest predicting education."""
    return education.forest_accuracy(bank_records(spark, data_dir))


def train_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of one-vs-rest logistic regression predicting education."""
    return education.one_vs_rest_accuracy(bank_records(spark, data_dir))


def grid_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of 18 forest settings; the best is refitted and saved."""
    return education.grid_search(bank_records(spark, data_dir), scratch_path(spark, "education_forest_best"))


def scored_records(model: PipelineModel, records: DataFrame) -> DataFrame:
    """partition, offset, probability and prediction of typed record messages.

    Works on a stream or a batch of the same records alike.
    """
    typed = records.withColumns({c: F.col(c).cast("double") for c in NUMERIC_FIELDS})
    return sub.score(model, typed).select("partition", "offset", "probability", "prediction")


def run_stream_scores(spark: SparkSession, data_dir: str, model: PipelineModel) -> DataFrame:
    """Score the newtopic record stream with ``model`` into a table; returns the table."""
    from ..streaming import jobs
    from . import streams

    records = jobs.message_records(streams.record_stream(spark, data_dir))
    out, ckpt = scratch_path(spark, "model_scores"), scratch_path(spark, "model_scores_ckpt")
    query = (scored_records(model, records).writeStream.option("checkpointLocation", ckpt)
             .trigger(availableNow=True).format("parquet").option("path", out)
             .outputMode("append").start())
    jobs.drain(query)
    return spark.read.parquet(out)


def stream_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each newtopic record message with the saved best model, as a stream.

    The model is loaded once, before the stream starts; every micro-batch
    reuses it. Records come from the typed, de-duplicated record stream.
    """
    _, path = save_best_model(spark, data_dir)
    return run_stream_scores(spark, data_dir, PipelineModel.load(path))


def train_and_serve_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: train and compare the models, save the best, score the message
    stream with it and publish every scored record to the 'anomalies' topic (predicted
    subscriber) or the 'normal' topic.

    Returns the published records read back from both topics: partition, offset,
    probability, prediction and topic.
    """
    from ..sources.topics import FileTransport
    from ..streaming import jobs
    from . import streams

    _, path = save_best_model(spark, data_dir)
    model = PipelineModel.load(path)
    records = jobs.message_records(streams.record_stream(spark, data_dir))
    typed = records.withColumns({c: F.col(c).cast("double") for c in NUMERIC_FIELDS})
    scored = sub.score(model, typed).select(
        "partition", "offset", "probability", "prediction",
        F.when(F.col("prediction") == 1.0, "anomalies").otherwise("normal").alias("topic"))
    transport = FileTransport(scratch_path(spark, "scored_topics"))
    ckpt = scratch_path(spark, "scored_topics_ckpt")
    query = (scored.writeStream.option("checkpointLocation", ckpt).trigger(availableNow=True)
             .format("parquet").partitionBy("topic").option("path", transport.path)
             .outputMode("append").start())
    jobs.drain(query)
    return spark.read.parquet(transport.path).select("partition", "offset", "probability", "prediction", "topic")


def explore_and_tune_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration run end to end, summarised as (step, metric, value) rows.

    Every step works on what the one before left: records with a known education get their other
    gaps filled, education is encoded as indicators and rebuilt from them, numbers are scaled and
    profiled, outliers go, and the education classifiers are trained, tuned and compared on the rest.
    """
    records = bank_records(spark, data_dir).where("education is not null")
    categories = [c for c in CATEGORICAL_FIELDS if c != "education"]
    gaps = records.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in [*categories, *NUMERIC_FIELDS]]).first()
    fills = clean.fit_fills(records, categories, NUMERIC_FIELDS)
    numbers = [c for c in NUMERIC_FIELDS if fills[c] is not None]
    filled = clean.impute(records, fills)
    indicators, vocabulary = features.one_hot_map(filled, "education")
    rebuilt = filled.withColumn("education", features.collapse_one_hot(
        indicators, "education_", vocabulary[0] if vocabulary else None))
    path = scratch_path(spark, "scaled_records")
    clean.min_max_scale(rebuilt, numbers).write.parquet(path)
    scaled = spark.read.parquet(path)
    outliers = profile.box_stats(scaled, numbers).agg(F.sum("outliers")).first()[0]
    path = scratch_path(spark, "usual_records")
    clean.drop_zscore_outliers(scaled, numbers).write.parquet(path)
    usual = spark.read.parquet(path)
    related = profile.correlation_matrix(usual, numbers).where("col_a <> col_b").agg(F.max(F.abs("pearson"))).first()[0]
    grid = education.grid_search(usual, scratch_path(spark, "education_forest_best"))
    steps = [("impute", "values_filled", sum(n for c, n in gaps.asDict().items() if fills[c] is not None)),
             ("one_hot", "indicators", max(0, len(vocabulary) - 1)),
             ("min_max_scale", "rows", scaled.count()),
             ("box_stats", "outliers", outliers),
             ("drop_zscore_outliers", "rows_kept", usual.count()),
             ("correlation_matrix", "max_abs_pearson", related),
             ("train_education_forest", "accuracy", education.forest_accuracy(usual).first()["accuracy"]),
             ("grid_search_forest", "best_mean_accuracy", grid.where("best").first()["mean_accuracy"]),
             ("train_one_vs_rest", "accuracy", education.one_vs_rest_accuracy(usual).first()["accuracy"])]
    return spark.createDataFrame([(s, m, None if v is None else float(v)) for s, m, v in steps],
                                 "step string, metric string, value double")
