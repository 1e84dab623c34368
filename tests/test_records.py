"""Record-table jobs against their SQL statements, on normal and odd data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import records

from .conftest import assert_same, duck

WITH_SQL = [
    ("anomalous_balances", records.ANOMALOUS_BALANCES_SQL),
    ("exchange_records_csv", records.EXCHANGE_RECORDS_CSV_SQL),
    ("education_training_table", records.EDUCATION_TRAINING_TABLE_SQL),
    ("flag_anomalies", records.FLAG_ANOMALIES_SQL),
    ("anomaly_share_by_job", records.ANOMALY_SHARE_BY_JOB_SQL),
    ("null_counts", records.NULL_COUNTS_SQL),
    ("drop_incomplete_records", records.DROP_INCOMPLETE_RECORDS_SQL),
    ("impute_mode", records.IMPUTE_MODE_SQL),
    ("impute_mean", records.IMPUTE_MEAN_SQL),
    ("standardize", records.STANDARDIZE_SQL),
    ("min_max_scale", records.MIN_MAX_SCALE_SQL),
    ("drop_zscore_outliers", records.DROP_ZSCORE_OUTLIERS_SQL),
    ("clean_bank_records", records.CLEAN_BANK_RECORDS_SQL),
    ("recode_values", records.RECODE_VALUES_SQL),
    ("alphabetical_codes", records.ALPHABETICAL_CODES_SQL),
    ("frequency_index", records.FREQUENCY_INDEX_SQL),
    ("index_label", records.INDEX_LABEL_SQL),
    ("assemble_features", records.ASSEMBLE_FEATURES_SQL),
    ("collapse_one_hot", records.COLLAPSE_ONE_HOT_SQL),
    ("keyed_random_split", records.KEYED_RANDOM_SPLIT_SQL),
    ("confusion_matrix", records.CONFUSION_MATRIX_SQL),
    ("rule_metric_report", records.RULE_METRIC_REPORT_SQL),
    ("format_metric_text", records.FORMAT_METRIC_TEXT_SQL),
    ("box_stats", records.BOX_STATS_SQL),
    ("correlation_matrix", records.CORRELATION_MATRIX_SQL),
    ("numeric_histogram", records.NUMERIC_HISTOGRAM_SQL),
    ("scatter_density", records.SCATTER_DENSITY_SQL),
    ("bank_profile_report", records.BANK_PROFILE_REPORT_SQL),
    ("screen_categorical_columns", records.SCREEN_CATEGORICAL_COLUMNS_SQL),
    ("education_baseline_accuracy", records.EDUCATION_BASELINE_ACCURACY_SQL),
]


@pytest.mark.parametrize("name,sql", WITH_SQL, ids=[n for n, _ in WITH_SQL])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(records, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)


def test_approx_distinct_counts_within_bounds(spark, sf_mid):
    got = {r["column_name"]: r["estimate"] for r in records.approx_distinct_counts(spark, sf_mid).collect()}
    con = duck(sf_mid)
    exact = {c: con.execute(f'SELECT count(DISTINCT "{c}") FROM bank_records').fetchone()[0]
             for c in records.ALL_COLUMNS}
    exact["message_key"] = con.execute("SELECT count(DISTINCT key) FROM topic_messages").fetchone()[0]
    assert set(got) == set(exact)
    for c, n in exact.items():
        if n < 100:
            assert abs(got[c] - n) <= 5, c
        else:
            assert abs(got[c] - n) <= 0.05 * n, c


def test_approx_box_stats_rank_bound(spark, sf_mid):
    import numpy as np
    con = duck(sf_mid)
    for r in records.approx_box_stats(spark, sf_mid).collect():
        values = np.sort(np.array([v[0] for v in con.execute(
            f"SELECT {r['column_name']} FROM bank_records WHERE {r['column_name']} IS NOT NULL").fetchall()]))
        n = len(values)
        for q, p in ((r["q1"], 0.25), (r["median"], 0.5), (r["q3"], 0.75)):
            lo = np.searchsorted(values, q, "left")
            hi = np.searchsorted(values, q, "right") - 1
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_one_hot_encode_brute_force(spark, odd_dir):
    df = records.one_hot_encode(spark, odd_dir)
    con = duck(odd_dir)
    values = [r[0] for r in con.execute("SELECT DISTINCT education FROM bank_records WHERE education IS NOT NULL").fetchall()]
    vocab = sorted(values)
    edu = dict(con.execute("SELECT record_id, education FROM bank_records").fetchall())
    for r in df.collect():
        assert set(r.indicators) == {f"education_{v}" for v in vocab[1:]}
        for v in vocab[1:]:
            assert r.indicators[f"education_{v}"] == int(edu[r.record_id] == v)


def test_education_table_of_empty_columns(spark, sf_small):
    """A column without any value, and one that is missing."""
    table = records.bank_records(spark, sf_small)
    bare = table.withColumn("age", F.lit(None).cast("int")).withColumn("job", F.lit(None).cast("string"))
    got = records.education_table(bare).collect()
    assert got and all(r.numbers[0] is None and None not in r.numbers[1:] for r in got)
    assert not any(i.startswith("job_") for r in got for i in r.indicators)
    for missing in ("job", "education"):
        with pytest.raises(ValueError, match=missing):
            records.education_table(table.drop(missing))
