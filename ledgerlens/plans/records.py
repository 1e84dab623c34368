"""Jobs over the customer-record table ``bank_records``.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; jobs whose
result is a written table write it under the session's checkpoint folder
and return the table read back. ``*_SQL`` constants state the same results
in plain SQL over a view named ``bank_records``; the test suite runs them
on DuckDB to check the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.payloads import encode_string_object
from ..operators import clean, features, metrics, profile, rules, splits
from ..schema import CATEGORICAL_FIELDS, KEY_FIELD, NUMERIC_FIELDS, RECORD_FIELDS, STRING_FIELDS
from ..session import scratch_path
from ..sources import files
from ..sources.tables import bank_records

ALL_COLUMNS = (KEY_FIELD,) + RECORD_FIELDS


def _q(name: str) -> str:
    return f'"{name}"'


# ---------------------------------------------------------------- the rule

ANOMALOUS_BALANCES_SQL = """
SELECT balance, age FROM bank_records WHERE balance > 1000 AND age > 35
"""


def anomalous_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance and age of every customer over 35 holding more than 1,000.

    The batch form of the streaming anomaly job: the rows are appended to
    JSON Lines files and the written files are returned.
    """
    out = scratch_path(spark, "anomalous_balances")
    rules.select_anomalies(bank_records(spark, data_dir)).write.mode("errorifexists").json(out)
    return spark.read.schema("balance int, age int").json(out)


FLAG_ANOMALIES_SQL = """
SELECT record_id, COALESCE(balance > 1000 AND age > 35, false) AS anomaly FROM bank_records
"""


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its anomaly flag (never NULL)."""
    return rules.flag_anomalies(bank_records(spark, data_dir)).select(KEY_FIELD, "anomaly")


_NORM_JOB = r"lower(regexp_replace(job, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))"

ANOMALY_SHARE_BY_JOB_SQL = f"""
SELECT {_NORM_JOB} AS job, count(*) AS records,
       count(*) FILTER (WHERE balance > 1000 AND age > 35) AS anomalies,
       count(*) FILTER (WHERE balance > 1000 AND age > 35) / count(*) AS share
FROM bank_records GROUP BY 1
"""


def anomaly_share_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged customers and their share per job, ignoring case and padding."""
    return rules.anomaly_share_by(bank_records(spark, data_dir), "job")


# ------------------------------------------------------------- cleaning

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_q(c)} IS NULL) AS nulls FROM bank_records"
    for c in ALL_COLUMNS)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of the record table."""
    df = bank_records(spark, data_dir)
    return profile.null_counts(df.select(*ALL_COLUMNS))


DROP_INCOMPLETE_RECORDS_SQL = (
    "SELECT " + ", ".join(_q(c) for c in ALL_COLUMNS) + " FROM bank_records WHERE "
    + " AND ".join(f"{_q(c)} IS NOT NULL" for c in ALL_COLUMNS))


def drop_incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with no missing value in any column."""
    return clean.drop_incomplete(bank_records(spark, data_dir).select(*ALL_COLUMNS))


def _mode_sql(c: str) -> str:
    return (f"(SELECT {_q(c)} FROM bank_records WHERE {_q(c)} IS NOT NULL "
            f"GROUP BY {_q(c)} ORDER BY count(*) DESC, {_q(c)} LIMIT 1)")


IMPUTE_MODE_SQL = ("SELECT record_id, "
                   + ", ".join(f"COALESCE({_q(c)}, {_mode_sql(c)}) AS {_q(c)}" for c in CATEGORICAL_FIELDS)
                   + " FROM bank_records")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing categories filled with each column's most frequent value."""
    df = bank_records(spark, data_dir).select(KEY_FIELD, *CATEGORICAL_FIELDS)
    return clean.impute_mode(df, CATEGORICAL_FIELDS)


IMPUTE_MEAN_SQL = ("SELECT record_id, "
                   + ", ".join(f"COALESCE(CAST({c} AS DOUBLE), (SELECT avg(CAST({c} AS DOUBLE)) "
                               f"FROM bank_records)) AS {c}" for c in NUMERIC_FIELDS)
                   + " FROM bank_records")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing numbers filled with each column's mean, as doubles."""
    df = bank_records(spark, data_dir).select(KEY_FIELD, *NUMERIC_FIELDS)
    return clean.impute_mean(df, NUMERIC_FIELDS)


def _stats_cte() -> str:
    parts = []
    for c in NUMERIC_FIELDS:
        parts += [f"avg(CAST({c} AS DOUBLE)) AS {c}_mean", f"stddev_pop(CAST({c} AS DOUBLE)) AS {c}_std",
                  f"min(CAST({c} AS DOUBLE)) AS {c}_min", f"max(CAST({c} AS DOUBLE)) AS {c}_max"]
    return "stats AS (SELECT " + ", ".join(parts) + " FROM bank_records)"


def _z_sql(c: str, src: str = "b", stats: str = "stats") -> str:
    return (f"CASE WHEN {src}.{c} IS NULL THEN NULL WHEN {stats}.{c}_std = 0 THEN 0.0 "
            f"ELSE (CAST({src}.{c} AS DOUBLE) - {stats}.{c}_mean) / {stats}.{c}_std END")


STANDARDIZE_SQL = (f"WITH {_stats_cte()} SELECT b.record_id, "
                   + ", ".join(f"{_z_sql(c)} AS {c}" for c in NUMERIC_FIELDS)
                   + " FROM bank_records b, stats")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric column as (v - mean) / population deviation; 0.0 if constant."""
    df = bank_records(spark, data_dir).select(KEY_FIELD, *NUMERIC_FIELDS)
    return clean.standardize(df, NUMERIC_FIELDS)


MIN_MAX_SCALE_SQL = (f"WITH {_stats_cte()} SELECT b.record_id, "
                     + ", ".join(f"CASE WHEN b.{c} IS NULL THEN NULL WHEN {c}_max = {c}_min THEN 0.0 "
                                 f"ELSE (CAST(b.{c} AS DOUBLE) - {c}_min) / ({c}_max - {c}_min) END AS {c}"
                                 for c in NUMERIC_FIELDS)
                     + " FROM bank_records b, stats")


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric column rescaled to [0, 1]; 0.0 for a constant column."""
    df = bank_records(spark, data_dir).select(KEY_FIELD, *NUMERIC_FIELDS)
    return clean.min_max_scale(df, NUMERIC_FIELDS)


DROP_ZSCORE_OUTLIERS_SQL = (f"WITH {_stats_cte()} SELECT b.record_id FROM bank_records b, stats WHERE "
                            + " AND ".join(f"abs({_z_sql(c)}) < 3" for c in NUMERIC_FIELDS))


def drop_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records within three standard deviations of the mean in every numeric column."""
    df = bank_records(spark, data_dir).select(KEY_FIELD, *NUMERIC_FIELDS)
    return clean.drop_zscore_outliers(df, NUMERIC_FIELDS).select(KEY_FIELD)


def _filled_cte() -> str:
    cats = ", ".join(f"COALESCE({_q(c)}, {_mode_sql(c)}) AS {_q(c)}" for c in CATEGORICAL_FIELDS)
    nums = ", ".join(f"COALESCE(CAST({c} AS DOUBLE), (SELECT avg(CAST({c} AS DOUBLE)) FROM bank_records)) AS {c}"
                     for c in NUMERIC_FIELDS)
    return f"filled AS (SELECT record_id, {cats}, {nums}, y FROM bank_records)"


def _stats_of(src: str, name: str) -> str:
    parts = []
    for c in NUMERIC_FIELDS:
        parts += [f"avg({c}) AS {c}_mean", f"stddev_pop({c}) AS {c}_std"]
    return f"{name} AS (SELECT " + ", ".join(parts) + f" FROM {src})"


CLEAN_BANK_RECORDS_SQL = (
    f"WITH {_filled_cte()}, {_stats_of('filled', 's1')}, "
    "kept AS (SELECT f.* FROM filled f, s1 WHERE "
    + " AND ".join(f"abs({_z_sql(c, 'f', 's1')}) < 3" for c in NUMERIC_FIELDS) + "), "
    f"{_stats_of('kept', 's2')} "
    "SELECT k.record_id, " + ", ".join(f"k.{_q(c)}" for c in CATEGORICAL_FIELDS) + ", "
    + ", ".join(f"{_z_sql(c, 'k', 's2')} AS {c}" for c in NUMERIC_FIELDS)
    + ", k.y FROM kept k, s2")


def clean_records(df: DataFrame) -> DataFrame:
    """Impute (mode, mean), drop |z| >= 3 outliers, then standardise the kept rows."""
    fills = clean.fit_fills(df, modes=CATEGORICAL_FIELDS, means=NUMERIC_FIELDS)
    filled = clean.impute(clean.impute(df, {c: fills[c] for c in CATEGORICAL_FIELDS}),
                          {c: fills[c] for c in NUMERIC_FIELDS}, as_double=True)
    kept = clean.drop_zscore_outliers(filled, NUMERIC_FIELDS)
    return clean.standardize(kept, NUMERIC_FIELDS).select(
        KEY_FIELD, *CATEGORICAL_FIELDS, *NUMERIC_FIELDS, "y")


def clean_bank_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned modelling table, written as Parquet and read back."""
    out = scratch_path(spark, "clean_bank_records")
    clean_records(bank_records(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


RECODE_VALUES_SQL = ("SELECT record_id, CAST(CASE month "
                     + " ".join(f"WHEN '{k}' THEN {v}" for k, v in clean.MONTH_NUMBERS.items())
                     + " END AS INTEGER) AS month_number FROM bank_records")


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month abbreviation to month number; other text gives NULL."""
    df = bank_records(spark, data_dir)
    return df.select(KEY_FIELD, clean.recode("month", clean.MONTH_NUMBERS).cast("int").alias("month_number"))


# ------------------------------------------------------------- features

ALPHABETICAL_CODES_SQL = """
WITH v AS (SELECT education, CAST(row_number() OVER (ORDER BY education) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT education FROM bank_records WHERE education IS NOT NULL))
SELECT b.record_id, v.code AS education_code FROM bank_records b LEFT JOIN v ON b.education = v.education
"""


def alphabetical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education coded 0..k-1 in sorted order."""
    df = bank_records(spark, data_dir).select(KEY_FIELD, "education")
    return features.alphabetical_codes(df, "education", "education_code").select(KEY_FIELD, "education_code")


def _freq_vocab_sql(c: str) -> str:
    return (f"v_{c} AS (SELECT {_q(c)} AS value, CAST(row_number() OVER (ORDER BY count(*) DESC, {_q(c)}) - 1 "
            f"AS DOUBLE) AS idx FROM bank_records WHERE {_q(c)} IS NOT NULL GROUP BY {_q(c)})")


FREQUENCY_INDEX_SQL = (
    "WITH " + ", ".join(_freq_vocab_sql(c) for c in CATEGORICAL_FIELDS)
    + " SELECT b.record_id, " + ", ".join(f"v_{c}.idx AS {c}_indexed" for c in CATEGORICAL_FIELDS)
    + " FROM bank_records b " + " ".join(f"JOIN v_{c} ON b.{_q(c)} = v_{c}.value" for c in CATEGORICAL_FIELDS))


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indexes of the nine categorical columns, over all records."""
    df = bank_records(spark, data_dir).select(KEY_FIELD, *CATEGORICAL_FIELDS)
    out = features.frequency_index(df, CATEGORICAL_FIELDS)
    return out.select(KEY_FIELD, *[f"{c}_indexed" for c in CATEGORICAL_FIELDS])


INDEX_LABEL_SQL = f"""
WITH {_freq_vocab_sql('y')}
SELECT b.record_id, v_y.idx AS label FROM bank_records b JOIN v_y ON b.y = v_y.value
"""


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer y as a numeric label, the most frequent answer 0.0."""
    df = bank_records(spark, data_dir).select(KEY_FIELD, "y")
    out = features.frequency_index(df, ["y"])
    return out.select(KEY_FIELD, F.col("y_indexed").alias("label"))


ASSEMBLE_FEATURES_SQL = (
    "WITH " + ", ".join(_freq_vocab_sql(c) for c in CATEGORICAL_FIELDS)
    + " SELECT b.record_id, [" + ", ".join(f"CAST(b.{c} AS DOUBLE)" for c in NUMERIC_FIELDS) + ", "
    + ", ".join(f"v_{c}.idx" for c in CATEGORICAL_FIELDS) + "] AS features FROM bank_records b "
    + " ".join(f"JOIN v_{c} ON b.{_q(c)} = v_{c}.value" for c in CATEGORICAL_FIELDS)
    + " WHERE " + " AND ".join(f"b.{c} IS NOT NULL" for c in NUMERIC_FIELDS))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One array of 16 doubles per complete record: numbers, then frequency indexes."""
    df = bank_records(spark, data_dir).select(KEY_FIELD, *NUMERIC_FIELDS, *CATEGORICAL_FIELDS)
    out = features.frequency_index(df.na.drop("any", subset=list(NUMERIC_FIELDS)), CATEGORICAL_FIELDS, ranked_in=df)
    return out.select(KEY_FIELD, features.feature_array(
        NUMERIC_FIELDS, [f"{c}_indexed" for c in CATEGORICAL_FIELDS]).alias("features"))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education as a map of 0/1 indicators, the first sorted value dropped."""
    df = bank_records(spark, data_dir).select(KEY_FIELD, "education")
    m, _ = features.one_hot_map(df, "education")
    return df.select(KEY_FIELD, m.alias("indicators"))


COLLAPSE_ONE_HOT_SQL = """
SELECT record_id, COALESCE(education, (SELECT min(education) FROM bank_records)) AS education_restored
FROM bank_records
"""


def collapse_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education rebuilt from its one-hot indicators; all zeros mean the dropped value."""
    df = bank_records(spark, data_dir).select(KEY_FIELD, "education")
    m, vocab = features.one_hot_map(df, "education")
    encoded = df.select(KEY_FIELD, m.alias("indicators"))
    return encoded.select(KEY_FIELD, features.collapse_one_hot(
        F.col("indicators"), "education_", vocab[0] if vocab else None).alias("education_restored"))


# --------------------------------------------------------------- splits

KEYED_RANDOM_SPLIT_SQL = """
SELECT record_id,
       CASE WHEN CAST('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 >= 7000
            THEN 'test' ELSE 'train' END AS subset
FROM bank_records
"""


def keyed_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 train/test by a seeded hash of the record key."""
    df = bank_records(spark, data_dir).select(KEY_FIELD)
    return splits.keyed_random_split(df, KEY_FIELD, 0.3, 42)


def exact_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled split with exactly ceil(0.3 n) test records, seed 42."""
    df = bank_records(spark, data_dir).select(KEY_FIELD)
    return splits.exact_split(df, KEY_FIELD, 0.3, 42)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds with near-equal shares of every y class, seed 42."""
    df = bank_records(spark, data_dir).select(KEY_FIELD, "y")
    return splits.stratified_folds(df, KEY_FIELD, "y", 5, 42).select(KEY_FIELD, "fold")


# -------------------------------------------------------------- metrics

def rule_predictions(df: DataFrame) -> DataFrame:
    """label (y exactly 'yes') and prediction (the anomaly rule) for records with a y."""
    return df.where(F.col("y").isNotNull()).select(
        KEY_FIELD,
        F.when(F.col("y") == "yes", 1.0).otherwise(0.0).alias("label"),
        F.when(rules.anomaly_rule(), 1.0).otherwise(0.0).alias("prediction"))


_RULE_PAIRS = """
pairs AS (SELECT CASE WHEN y = 'yes' THEN 1.0 ELSE 0.0 END::DOUBLE AS label,
                 CASE WHEN balance > 1000 AND age > 35 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction
          FROM bank_records WHERE y IS NOT NULL)"""

CONFUSION_MATRIX_SQL = f"""
WITH {_RULE_PAIRS}
SELECT label, prediction, count(*) AS count FROM pairs GROUP BY label, prediction
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (actual answer, rule prediction) pair."""
    return metrics.confusion_matrix(rule_predictions(bank_records(spark, data_dir)))


RULE_METRIC_REPORT_SQL = f"""
WITH {_RULE_PAIRS},
c AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tn,
             count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn FROM pairs),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rc,
                CASE WHEN tp + tn + fp + fn = 0 THEN NULL ELSE (tp + tn) / (tp + tn + fp + fn) END AS acc,
                CASE WHEN tp + tn + fp + fn = 0 THEN NULL ELSE (fp + fn) / (tp + tn + fp + fn) END AS err FROM c)
SELECT * FROM (
  SELECT 1 AS ordinal, 'True Positive (TP)' AS metric, tp AS value FROM r UNION ALL
  SELECT 2, 'True Negative (TN)', tn FROM r UNION ALL
  SELECT 3, 'False Positive (FP)', fp FROM r UNION ALL
  SELECT 4, 'False Negative (FN)', fn FROM r UNION ALL
  SELECT 5, 'accuracy', acc FROM r UNION ALL
  SELECT 6, 'precision', p FROM r UNION ALL
  SELECT 7, 'recall', rc FROM r UNION ALL
  SELECT 8, 'f1_score', CASE WHEN p + rc = 0 THEN 0.0 ELSE 2 * p * rc / (p + rc) END FROM r UNION ALL
  SELECT 9, 'error_rate', err FROM r)
"""


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_report(rule_predictions(bank_records(spark, data_dir)))


def print_report(report: DataFrame) -> None:
    """Print each metric with four decimals (nine rows reach the driver)."""
    for r in report.orderBy("ordinal").collect():
        v = "NULL" if r["value"] is None else f"{r['value']:.4f}"
        print(f"{r['metric']}: {v}")


def rule_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine metrics scoring the anomaly rule as a predictor of subscription.

    The report is written as ``metric,value`` CSV and printed.
    """
    report = rule_report(spark, data_dir)
    metrics.write_report_csv(report, scratch_path(spark, "rule_metric_report"))
    print_report(report)
    return report


def _fmt_sql(expr: str, places: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,18)), {places}) AS DECIMAL(38,{places}))::VARCHAR"


FORMAT_METRIC_TEXT_SQL = f"""
WITH m AS ({RULE_METRIC_REPORT_SQL})
SELECT ordinal, metric,
       CASE WHEN value IS NULL THEN NULL WHEN ordinal <= 4 THEN CAST(CAST(value AS BIGINT) AS VARCHAR)
            ELSE {_fmt_sql('value', 4)} END AS decimal_text,
       CASE WHEN value IS NULL OR ordinal <= 4 THEN NULL
            ELSE {_fmt_sql('value * 100', 2)} || '%' END AS percent_text
FROM m
"""


def format_metric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine rule metrics as display text."""
    return metrics.format_report(rule_report(spark, data_dir))


# -------------------------------------------------------------- profiles

def _box_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, q1, med AS median, q3,
  (SELECT min({c}) FROM bank_records WHERE {c} >= q1 - 1.5 * (q3 - q1))::DOUBLE AS lower_whisker,
  (SELECT max({c}) FROM bank_records WHERE {c} <= q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_whisker,
  (SELECT count(*) FROM bank_records WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med, quantile_cont({c}, 0.75) AS q3
      FROM bank_records)"""


BOX_STATS_SQL = "\nUNION ALL\n".join(_box_sql(c) for c in NUMERIC_FIELDS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot figures for each numeric column."""
    return profile.box_stats(bank_records(spark, data_dir), NUMERIC_FIELDS)


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures from approximate quartiles, for very large tables."""
    return profile.box_stats(bank_records(spark, data_dir), NUMERIC_FIELDS, approximate=True)


def _pearson_sql(a: str, b: str) -> str:
    if a == b:
        return f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_pop({a}) > 0 THEN 1.0 END AS pearson FROM bank_records"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_sxx({a}, {b}) * regr_syy({a}, {b}) > 0 "
            f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS pearson FROM bank_records")


CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(_pearson_sql(a, b) for a in NUMERIC_FIELDS for b in NUMERIC_FIELDS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    return profile.correlation_matrix(bank_records(spark, data_dir), NUMERIC_FIELDS)


def _hist_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, g.b AS bin,
  CASE WHEN hi = lo THEN lo ELSE lo + (g.b - 1) * ((hi - lo) / 10) END AS lower,
  CASE WHEN hi = lo THEN lo ELSE lo + g.b * ((hi - lo) / 10) END AS upper,
  (SELECT count(*) FROM bank_records WHERE {c} IS NOT NULL AND
     (CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor(10.0 * ({c} - lo) / (hi - lo)) AS INTEGER) + 1, 10) END) = g.b) AS count
FROM (SELECT min({c})::DOUBLE AS lo, max({c})::DOUBLE AS hi FROM bank_records) s,
     (SELECT CAST(range AS INTEGER) AS b FROM range(1, 11)) g
WHERE lo IS NOT NULL"""


NUMERIC_HISTOGRAM_SQL = "\nUNION ALL\n".join(_hist_sql(c) for c in NUMERIC_FIELDS)


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins per numeric column, empty bins included."""
    return profile.histogram(bank_records(spark, data_dir), NUMERIC_FIELDS, 10)


SCATTER_DENSITY_SQL = """
WITH p AS (SELECT age::DOUBLE AS x, balance::DOUBLE AS y FROM bank_records WHERE age IS NOT NULL AND balance IS NOT NULL),
s AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM p)
SELECT CASE WHEN x1 = x0 THEN 1 ELSE least(CAST(floor(20.0 * (x - x0) / (x1 - x0)) AS INTEGER) + 1, 20) END AS age_bin,
       CASE WHEN y1 = y0 THEN 1 ELSE least(CAST(floor(20.0 * (y - y0) / (y1 - y0)) AS INTEGER) + 1, 20) END AS balance_bin,
       count(*) AS count
FROM p, s GROUP BY 1, 2
"""


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts on a 20 x 20 grid of age against balance."""
    return profile.scatter_density(bank_records(spark, data_dir), "age", "balance", 20)


BANK_PROFILE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values, min({c}) AS min_value, max({c}) AS max_value, "
    f"avg({c}::DOUBLE) AS mean, stddev_pop({c}::DOUBLE) AS stddev FROM bank_records" for c in NUMERIC_FIELDS)


def bank_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass profile of each numeric column."""
    return profile.numeric_profile(bank_records(spark, data_dir), NUMERIC_FIELDS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of every record column and of message keys.

    HyperLogLog++ sketches with 1% relative standard deviation: one pass per
    table, memory per column independent of the data size.
    """
    from ..sources.tables import topic_messages

    records = profile.approx_distinct_counts(bank_records(spark, data_dir).select(*ALL_COLUMNS), ALL_COLUMNS)
    keys = topic_messages(spark, data_dir).select(F.col("key").alias("message_key"))
    return records.unionByName(profile.approx_distinct_counts(keys, ["message_key"]))


SCREEN_CATEGORICAL_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_q(c)}) AS distinct_values, "
    f"count(DISTINCT {_q(c)}) <= 100 AS kept FROM complete" for c in STRING_FIELDS)
SCREEN_CATEGORICAL_COLUMNS_SQL = (
    "WITH complete AS (" + DROP_INCOMPLETE_RECORDS_SQL + ")\n" + SCREEN_CATEGORICAL_COLUMNS_SQL)


def screen_categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts of the string columns over complete records; at most 100 are kept."""
    complete = clean.drop_incomplete(bank_records(spark, data_dir).select(*ALL_COLUMNS))
    return profile.keep_low_cardinality(complete, STRING_FIELDS, 100)


# ------------------------------------------------------------ messages

ENCODE_RECORD_JSON_SQL = ("SELECT record_id, json_object("
                          + ", ".join(f"'{c}', CAST({_q(c)} AS VARCHAR)" for c in RECORD_FIELDS)
                          + ")::VARCHAR AS value FROM bank_records")


def encode_record_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record as a one-line JSON message with all 17 values as strings."""
    df = bank_records(spark, data_dir)
    return df.select(KEY_FIELD, encode_string_object({c: F.col(c) for c in RECORD_FIELDS}).alias("value"))


# ------------------------------------------------------------ baselines

EDUCATION_BASELINE_ACCURACY_SQL = f"""
WITH s AS (SELECT job, education,
                  CASE WHEN CAST('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 >= 7000
                       THEN 'test' ELSE 'train' END AS subset
           FROM bank_records WHERE education IS NOT NULL),
per_job AS (SELECT job, education, row_number() OVER (PARTITION BY job ORDER BY count(*) DESC, education) AS rk
            FROM s WHERE subset = 'train' GROUP BY job, education),
overall AS (SELECT education FROM s WHERE subset = 'train' GROUP BY education ORDER BY count(*) DESC, education LIMIT 1),
t AS (SELECT s.education, COALESCE(p.education, (SELECT education FROM overall)) AS predicted
      FROM s LEFT JOIN per_job p ON s.job IS NOT DISTINCT FROM p.job AND p.rk = 1 WHERE s.subset = 'test')
SELECT count(*) AS test_rows, count(*) FILTER (WHERE education = predicted) AS correct,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE education = predicted))::DOUBLE / count(*) END AS accuracy
FROM t
"""


def education_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of predicting education as the most common one of the customer's job.

    The per-job mode table has one row per job, so it is small and joined
    back by Spark's size-checked broadcast; the counts behind it are
    combined map-side.
    """
    df = bank_records(spark, data_dir).where(F.col("education").isNotNull()).select(KEY_FIELD, "job", "education")
    split = splits.keyed_random_split(df, KEY_FIELD, 0.3, 42)
    train = split.where(F.col("subset") == "train")
    test = split.where(F.col("subset") == "test")
    per_job = train.groupBy("job").agg(F.mode("education", deterministic=True).alias("predicted"))
    fallback = train.agg(F.mode("education", deterministic=True)).first()[0]
    scored = (test.join(per_job, test["job"].eqNullSafe(per_job["job"]), "left")
                  .select(F.col("education"),
                          F.coalesce("predicted", F.lit(fallback)).alias("predicted")))
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.count_if(F.col("education") == F.col("predicted")).alias("correct")) \
                 .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("test_rows")))


# ---------------------------------------------------------------- exchange and training tables

EXCHANGE_RECORDS_CSV_SQL = f"SELECT {', '.join(map(_q, ALL_COLUMNS))} FROM bank_records"


def exchange_records_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records exported as semicolon-separated files and loaded back from them, every value as it was."""
    folder = scratch_path(spark, "exchanged_records")
    records = bank_records(spark, data_dir).select(*ALL_COLUMNS)
    files.write_csv(records, folder)
    return files.load_csv(spark, folder, records.schema)


_INDICATED = [f for f in STRING_FIELDS if f != "education"]

EDUCATION_TRAINING_TABLE_SQL = f"""
WITH r AS (SELECT * FROM bank_records WHERE education IS NOT NULL),
""" + ",\n".join(f"""m_{c} AS (SELECT (SELECT {_q(c)} FROM r WHERE {_q(c)} IS NOT NULL GROUP BY {_q(c)} ORDER BY count(*) DESC, {_q(c)} LIMIT 1) AS fill,
  (SELECT min({_q(c)}) FROM r) AS base)""" for c in _INDICATED) + f"""
SELECT record_id, [{', '.join(f'COALESCE({c}::DOUBLE, (SELECT avg({c}) FROM r))' for c in NUMERIC_FIELDS)}] AS numbers,
  list_filter([{', '.join(f"CASE WHEN COALESCE({_q(c)}, m_{c}.fill) <> m_{c}.base THEN '{c}_' || COALESCE({_q(c)}, m_{c}.fill) END" for c in _INDICATED)}],
              lambda x: x IS NOT NULL) AS indicators,
  CAST(dense_rank() OVER (ORDER BY education) - 1 AS INTEGER) AS target
FROM r, {', '.join(f'm_{c}' for c in _INDICATED)}
"""


def education_table(records: DataFrame) -> DataFrame:
    """record_id, numbers, indicators and target of all records with an education.

    Missing numbers are filled with the mean, missing texts with the most frequent one. ``indicators`` names the
    categories that are 1 in the record's one-hot coding, in which each column's first text in sorted order has none;
    ``target`` is the code of the education. A missing column stops the job with a message.
    """
    known = records.where(F.col("education").isNotNull()) if "education" in records.columns else records
    if missing := [c for c in ALL_COLUMNS if c not in records.columns]:
        raise ValueError(f"missing columns: {missing}")
    candidates, _ = clean.select_target(known.select(*ALL_COLUMNS), "education", drop=[KEY_FIELD])
    numbers, texts = (clean.select_by_type(candidates, kind).columns for kind in ("numeric", "string"))
    fills = clean.fit_fills(known, modes=texts, means=numbers)
    first = known.agg(*[F.min(F.col(c)).alias(c) for c in texts]).first()
    coded = features.alphabetical_codes(known, "education", "target")

    def indicator(c: str) -> Column:
        text = F.coalesce(F.col(c), F.lit(fills[c]).cast("string"))
        return F.when(text != F.lit(first[c]).cast("string"), F.concat(F.lit(f"{c}_"), text))

    return coded.select(
        KEY_FIELD, F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(fills[c]).cast("double")) for c in numbers]).alias("numbers"),
        F.array_compact(F.array(*map(indicator, texts))).alias("indicators"), F.col("target").cast("int").alias("target"))


def education_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table of the education classifiers."""
    return education_table(bank_records(spark, data_dir))
