"""Model jobs: invariants (disjoint splits, no label leakage, metric laws, save/load)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerlens.models import subscription as sub
from ledgerlens.plans import models
from ledgerlens.schema import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from ledgerlens.sources.tables import bank_records

COUNTS = ("True Positive (TP)", "True Negative (TN)", "False Positive (FP)", "False Negative (FN)")


def _metrics(report):
    return {r["metric"]: r["value"] for r in report.collect()}


@pytest.mark.parametrize("name", ["train_decision_tree_report", "train_random_forest_report",
                                  "train_logistic_report"])
def test_report_laws(spark, sf_mid, name):
    m = _metrics(getattr(models, name)(spark, sf_mid))
    tp, tn, fp, fn = (m[c] for c in COUNTS)
    n = tp + tn + fp + fn
    assert n > 0 and all(float(v).is_integer() for v in (tp, tn, fp, fn))
    assert m["accuracy"] == pytest.approx((tp + tn) / n)
    assert m["error_rate"] == pytest.approx((fp + fn) / n)
    p = tp / (tp + fp) if tp + fp else 0.0
    r = tp / (tp + fn) if tp + fn else 0.0
    assert m["precision"] == pytest.approx(p) and m["recall"] == pytest.approx(r)
    assert m["f1_score"] == pytest.approx(2 * p * r / (p + r) if p + r else 0.0)
    majority = max(tn + fp, tp + fn) / n
    assert m["accuracy"] >= majority - 0.05


def test_label_is_never_a_feature(spark, sf_mid):
    data = sub.with_split(sub.complete_records(spark.read.parquet(f"{sf_mid}/bank_records.parquet")), 0.3, 42)
    cats = sub.screened_categories(data)
    assert "y" not in cats and "record_id" not in cats
    train = data.where("subset = 'train'").select("record_id")
    test = data.where("subset = 'test'").select("record_id")
    assert train.join(test, "record_id").count() == 0


def test_compare_models_shares_test_rows(spark, sf_mid):
    rows = models.compare_models(spark, sf_mid).collect()
    assert sorted(r["model"] for r in rows) == ["decision_tree", "logistic_regression", "random_forest"]
    assert len({r["tp"] + r["tn"] + r["fp"] + r["fn"] for r in rows}) == 1
    assert sum(r["best"] for r in rows) == 1 and {r["rank"] for r in rows} == {1, 2, 3}


def test_saved_model_predicts_the_same(spark, sf_mid):
    df = models.save_and_load_model(spark, sf_mid)
    features = bank_records(spark, sf_mid).select("record_id", *NUMERIC_FIELDS, *CATEGORICAL_FIELDS)
    assert df.count() == features.na.drop("any", subset=features.columns[1:]).count() > 0  # also without an answer
    assert df.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0


def test_predictions_are_consistent(spark, odd_dir):
    df = models.predict_with_model(spark, odd_dir)
    assert df.select("record_id").distinct().count() == df.count()
    bad = df.where((F.col("probability") < 0) | (F.col("probability") > 1)
                   | ((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)))
    assert bad.count() == 0


def test_streamed_scores_equal_batch_scores(spark, odd_dir):
    from ledgerlens.operators import messages as M
    from ledgerlens.plans.messages import record_messages

    model, path = models.save_best_model(spark, odd_dir)
    from pyspark.ml import PipelineModel
    loaded = PipelineModel.load(path)
    streamed = models.run_stream_scores(spark, odd_dir, loaded)
    assert streamed.select("partition", "offset").distinct().count() == streamed.count()
    assert streamed.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    batch_records = M.typed_message_records(record_messages(spark, odd_dir)).dropDuplicates(["partition", "offset"])
    batch = models.scored_records(model, batch_records)
    key = lambda r: (r.partition, r.offset)
    got = sorted(streamed.collect(), key=key)
    want = sorted(batch.collect(), key=key)
    assert [(key(r), r.prediction) for r in got] == [(key(r), r.prediction) for r in want]
    assert all(abs(a.probability - b.probability) < 1e-12 for a, b in zip(got, want))


def test_grid_search_table(spark, sf_small):
    rows = models.grid_search_forest(spark, sf_small).collect()
    assert len(rows) == 18 and sum(r.best for r in rows) == 1
    assert [(r.num_trees, r.max_depth, r.min_leaf) for r in rows] == [
        (t, d, leaf) for t in (50, 100, 200) for d in (10, 20, 30) for leaf in (1, 2)]
    best = max(rows, key=lambda r: r.mean_accuracy)
    assert all(0 <= r.mean_accuracy <= 1 for r in rows)
    assert [r for r in rows if r.best][0].mean_accuracy == best.mean_accuracy
