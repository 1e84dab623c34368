"""Jobs over flat vectors (``feature_vectors``) and images (``image_tensors``).

``*_SQL`` constants state the results in SQL over views named like the
tables; the test suite runs them on DuckDB against the Spark jobs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import features, tensors as T
from ..session import scratch_path
from ..sources.tables import feature_vectors, image_tensors

_PROBLEM_SQL = """CASE WHEN x IS NULL THEN 'missing' WHEN len(x) <> 784 THEN 'length'
  WHEN list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v) OR v < 0 OR v > 1)) THEN 'range' END"""

VALIDATE_FEATURE_VECTORS_SQL = f"""
SELECT vec_id, subset, ({_PROBLEM_SQL}) IS NULL AS valid, {_PROBLEM_SQL} AS problem FROM feature_vectors
"""


def validate_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector checked for 784 values in [0, 1]; invalid ones are quarantined."""
    table = scratch_path(spark, "vector_checks")
    checked = T.validate_vectors(feature_vectors(spark, data_dir))
    # One pass: the valid=false folder, which keeps the vectors, is the quarantine.
    checked.select("vec_id", "subset", "problem", F.when(~F.col("valid"), F.col("x")).alias("x"), "valid") \
        .write.mode("errorifexists").partitionBy("valid").parquet(table)
    return spark.read.parquet(table).select("vec_id", "subset", F.col("valid").cast("boolean"), "problem")


def valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.validate_vectors(feature_vectors(spark, data_dir)).where("valid").select("vec_id", "x", "subset")


BASELINE_RECONSTRUCTION_LOSS_SQL = f"""
WITH v AS (SELECT vec_id, x, subset FROM feature_vectors WHERE ({_PROBLEM_SQL}) IS NULL),
e AS (SELECT vec_id, subset, unnest(x)::DOUBLE AS xv, generate_subscripts(x, 1) AS i FROM v),
m AS (SELECT i, greatest(least(avg(xv), 1 - 1e-7), 1e-7) AS m FROM e WHERE subset = 'train' GROUP BY i)
SELECT e.vec_id, avg(-(xv * ln(m) + (1 - xv) * ln(1 - m))) AS loss
FROM e JOIN m USING (i) WHERE e.subset = 'test' GROUP BY e.vec_id
"""


def baseline_reconstruction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test vector, cross-entropy against the mean training vector."""
    valid = valid_vectors(spark, data_dir)
    m = T.mean_vector(valid.where(F.col("subset") == "train"))
    test = valid.where(F.col("subset") == "test")
    return test.select("vec_id", T.cross_entropy_against("x", m).alias("loss"))


RESCALE_IMAGE_PIXELS_SQL = """
SELECT img_id, list_transform(pixels, lambda p: CAST(p / 255.0 AS FLOAT)) AS "values" FROM image_tensors
"""


def rescale_image_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels 0..255 as floats in [0, 1]."""
    return image_tensors(spark, data_dir).select("img_id", features.rescale_array("pixels").alias("values"))


ONE_HOT_IMAGE_LABELS_SQL = """
SELECT img_id, CASE WHEN label BETWEEN 0 AND 9
                    THEN list_transform(range(10), lambda i: CAST(i = label AS INTEGER)) END AS target
FROM image_tensors
"""


def one_hot_image_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class number as a ten-element indicator array."""
    return image_tensors(spark, data_dir).select("img_id", features.one_hot_array("label", 10).alias("target"))


IMAGE_CLASS_BALANCE_SQL = """
SELECT subset, label, count(*) AS images, count(*) / sum(count(*)) OVER (PARTITION BY subset) AS share,
       count(*) FILTER (WHERE pixels IS NULL OR len(pixels) <> 3072) AS bad_pixels
FROM image_tensors GROUP BY subset, label
"""


def image_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images per class and subset, with shares and bad-pixel counts."""
    return T.class_balance(image_tensors(spark, data_dir))


def train_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation loss per epoch of a 784-32-784 autoencoder.

    The fitted weights are kept as a Parquet table (one row per layer) under
    the checkpoint folder for encoding and decoding.
    """
    from ..models import autoencoder as ae

    weights, history = ae.fit(valid_vectors(spark, data_dir))
    save_weights(spark, weights, scratch_path(spark, "autoencoder_weights"))
    return spark.createDataFrame(history, "epoch int, train_loss double, val_loss double")


def save_weights(spark: SparkSession, weights, path: str) -> None:
    rows = [("w1", weights.w1.ravel().tolist()), ("b1", weights.b1.tolist()),
            ("w2", weights.w2.ravel().tolist()), ("b2", weights.b2.tolist())]
    spark.createDataFrame(rows, "layer string, values array<double>").coalesce(1).write.parquet(path)


def load_weights(spark: SparkSession, path: str):
    """The weights that ``save_weights`` wrote, for use without fitting again."""
    from ..models import autoencoder as ae

    layers = {r["layer"]: np.array(r["values"]) for r in spark.read.parquet(path).collect()}
    code, width = len(layers["b1"]), len(layers["b2"])
    return ae.Weights(layers["w1"].reshape(width, code), layers["b1"], layers["w2"].reshape(code, width), layers["b2"])


def score_with_saved_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruction loss of every test vector, from the fitted network and from the one loaded from its saved files."""
    from ..models import autoencoder as ae

    vectors, path = valid_vectors(spark, data_dir), scratch_path(spark, "saved_autoencoder")
    weights, _ = ae.fit(vectors)
    save_weights(spark, weights, path)
    test = vectors.where(F.col("subset") == "test")
    before, after = (ae.apply(test, w).select("vec_id", F.col("loss").alias(name))
                     for w, name in ((weights, "loss_before"), (load_weights(spark, path), "loss_after")))
    return before.join(after, "vec_id")


def encode_decode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid vector encoded to 32 values and decoded back to 784 by the fitted autoencoder."""
    from ..models import autoencoder as ae

    vectors = valid_vectors(spark, data_dir)
    weights, _ = ae.fit(vectors)
    return ae.apply(vectors, weights)


def full_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return image_tensors(spark, data_dir).where(F.col("pixels").isNotNull() & (F.size("pixels") == 3072))


def classify_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the convolutional classifier on labelled training images; score every test image."""
    from ..models import convnet

    images = full_images(spark, data_dir)
    train = images.where((F.col("subset") == "train") & F.col("label").between(0, 9))
    theta = convnet.fit(train, epochs=30, batch_rows=128, learning_rate=0.003)
    return convnet.predict(images.where(F.col("subset") == "test"), theta)


def categorical_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy and accuracy of the image classifier on labelled test images."""
    scored = classify_images(spark, data_dir)
    labels = image_tensors(spark, data_dir).select("img_id", "label")
    joined = scored.join(labels, "img_id").where(F.col("label").between(0, 9))
    p_true = F.element_at("probabilities", F.col("label") + 1)
    clipped = F.least(F.greatest(p_true, F.lit(1e-7)), F.lit(1.0))
    return joined.agg(F.count(F.lit(1)).alias("images"), F.avg(-F.log(clipped)).alias("loss"),
                      F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))
