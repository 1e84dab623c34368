"""Subscription (y) classifiers: decision tree, random forest and logistic regression.

Feature preparation and the classifier form one ``Pipeline`` fitted on the
training rows only, so the fitted category indexes travel with the model
when it is saved and serve batch tables and streams alike. Category values
not seen in training get one extra index instead of dropping the row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from ..functions.text import normalise_category
from ..operators import metrics, profile
from ..operators.splits import key_bucket
from ..sources.tables import laid_out
from ..schema import CATEGORICAL_FIELDS, KEY_FIELD, NUMERIC_FIELDS, RECORD_FIELDS, STRING_FIELDS

# String columns with more distinct values are left out of the tree models.
MAX_CATEGORIES = 100


@dataclass(frozen=True)
class Spec:
    """What to train: the estimator, its split and its categorical features."""

    name: str
    test_share: float
    seed: int
    categorical: Sequence[str] | None  # None: screen string columns by cardinality


def complete_records(df: DataFrame) -> DataFrame:
    """Records with every field present, with the numbers as doubles and a 0/1 label.

    Answers are compared after trimming and lower-casing, so ``' no '`` and
    ``'NO'`` are one answer. The most frequent one (of equals, the first by code
    point) is the negative class, any other the positive.
    """
    full = df.na.drop("any", subset=list(RECORD_FIELDS))
    answer = normalise_category("y")
    most = full.groupBy(answer.alias("answer")).count().orderBy(F.desc("count"), "answer").first()
    return (full.withColumn("label", (answer != F.lit(most["answer"] if most else "")).cast("double"))
                .withColumns({c: F.col(c).cast("double") for c in NUMERIC_FIELDS}))


def with_split(df: DataFrame, test_share: float, seed: int) -> DataFrame:
    threshold = int(round((1.0 - test_share) * 10000))
    return df.withColumn("subset", F.when(key_bucket(KEY_FIELD, seed) >= threshold, "test").otherwise("train"))


def screened_categories(df: DataFrame, max_distinct: int = MAX_CATEGORIES) -> list[str]:
    """String feature columns with at most ``max_distinct`` values; never the label."""
    candidates = [c for c in STRING_FIELDS if c != "y"]
    kept = profile.keep_low_cardinality(df, candidates, max_distinct).where("kept").collect()
    names = {r["column_name"] for r in kept}
    return [c for c in candidates if c in names]


def feature_stages(categorical: Sequence[str]) -> list:
    indexed = [f"{c}_indexed" for c in categorical]
    stages = []
    if categorical:
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=indexed,
                                    stringOrderType="frequencyDesc", handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=list(NUMERIC_FIELDS) + indexed, outputCol="features",
                                  handleInvalid="keep"))
    return stages


def estimator(name: str, seed: int = 42):
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=5, maxBins=MAX_CATEGORIES + 1, impurity="gini", seed=seed)
    if name == "random_forest":
        return RandomForestClassifier(numTrees=20, maxDepth=5, maxBins=MAX_CATEGORIES + 1, impurity="gini",
                                      featureSubsetStrategy="sqrt", bootstrap=True, seed=seed)
    if name == "logistic_regression":
        return LogisticRegression(maxIter=100, regParam=0.0, elasticNetParam=0.0, threshold=0.5,
                                  family="binomial")
    raise ValueError(name)


def fit(train: DataFrame, name: str, categorical: Sequence[str], seed: int = 42) -> PipelineModel:
    prepared = Pipeline(stages=feature_stages(categorical)).fit(train)
    features = prepared.transform(train).persist()
    try:
        return PipelineModel(stages=[*prepared.stages, fit_classifier(features, name, seed)])
    finally:
        features.unpersist()


def leaf_size(features: DataFrame, sizes: Sequence[int] = (1, 10, 30, 100, 300), folds: int = 3) -> int:
    """The largest of some least leaf sizes with which trees do about as well as with the best one.

    They are judged on rows of ``features`` that they have not seen, and may be right less often by one standard error.
    """
    fold = F.pmod(F.xxhash64(F.lit("leaf"), KEY_FIELD), F.lit(folds))
    right = dict.fromkeys(sizes, 0)
    for size in sizes:
        for k in range(folds):
            tree = estimator("decision_tree").setMinInstancesPerNode(size).fit(features.where(fold != k))
            right[size] += tree.transform(features.where(fold == k)).where("prediction = label").count()
    best, rows = max(right.values()), features.count()
    error = math.sqrt(best * (rows - best) / rows) if rows else 0
    return max(size for size in sizes if right[size] >= best - error)


def fit_classifier(features: DataFrame, name: str, seed: int = 42):
    """Train on prepared rows; the decision tree's leaf size is chosen on the same rows."""
    chosen = estimator(name, seed)
    if name == "decision_tree":
        chosen.setMinInstancesPerNode(leaf_size(features))
    return chosen.fit(features)


def scorable_records(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Records with every feature that ``model`` reads, with the numbers as doubles; the answer may be missing."""
    categorical = [c for stage in model.stages if isinstance(stage, StringIndexerModel) for c in stage.getInputCols()]
    return (df.na.drop("any", subset=[*NUMERIC_FIELDS, *categorical])
              .withColumns({c: F.col(c).cast("double") for c in NUMERIC_FIELDS}))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` of the positive answer and ``prediction`` (1.0 above 0.5)."""
    scored = model.transform(df)
    p_yes = vector_to_array("probability")[1]
    return (scored.withColumn("probability", p_yes)
                  .drop("prediction", "rawPrediction", "features")
                  .withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)))


SPECS = {
    "decision_tree": Spec("decision_tree", 0.3, 42, None),
    "random_forest": Spec("random_forest", 0.3, 42, None),
    "logistic_regression": Spec("logistic_regression", 0.2, 1234, CATEGORICAL_FIELDS),
}


def train_and_report(records: DataFrame, name: str) -> tuple[PipelineModel, DataFrame]:
    """Fit one model on its training rows and report the nine metrics on its test rows."""
    spec = SPECS[name]
    data = laid_out(with_split(complete_records(records), spec.test_share, spec.seed), KEY_FIELD).persist()
    try:
        cats = list(spec.categorical) if spec.categorical is not None else screened_categories(data)
        model = fit(data.where("subset = 'train'"), name, cats)
        report = metrics.metric_report(score(model, data.where("subset = 'test'")))
        return model, _materialise(report)
    finally:
        data.unpersist()


def _materialise(small: DataFrame) -> DataFrame:
    """Compute a result of a few rows once, so it survives releasing the cached input."""
    return small.sparkSession.createDataFrame(small.collect(), small.schema)


def compare(records: DataFrame, names: Sequence[str] = ("decision_tree", "random_forest",
                                                         "logistic_regression"),
            test_share: float = 0.3, seed: int = 42) -> tuple[dict[str, PipelineModel], DataFrame]:
    """Train every model on one shared split and rank them by F1 on the shared test rows."""
    data = laid_out(with_split(complete_records(records), test_share, seed), KEY_FIELD).persist()
    try:
        train, test = data.where("subset = 'train'"), data.where("subset = 'test'")
        screened = screened_categories(data)
        # Models with the same categorical features share one fitted preparation;
        # its output on the training rows is cached once for all their fits.
        prepared: dict[tuple[str, ...], tuple[PipelineModel, DataFrame]] = {}
        models, rows = {}, None
        for name in names:
            cats = tuple(CATEGORICAL_FIELDS if name == "logistic_regression" else screened)
            if cats not in prepared:
                prep = Pipeline(stages=feature_stages(cats)).fit(train)
                prepared[cats] = (prep, prep.transform(train).persist())
            prep, features = prepared[cats]
            classifier = fit_classifier(features, name)
            models[name] = PipelineModel(stages=[*prep.stages, classifier])
            counts = metrics.with_ratios(metrics.binary_counts(score(models[name], test)))
            counts = counts.select(F.lit(name).alias("model"), "*")
            rows = counts if rows is None else rows.unionByName(counts)
        table = metrics.rank_models(rows).select(
            "model", "tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "f1_score", "rank", "best")
        result = _materialise(table)
        for _, features in prepared.values():
            features.unpersist()
        return models, result
    finally:
        data.unpersist()
