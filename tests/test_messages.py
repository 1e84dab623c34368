"""Line and message jobs against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators import messages as M
from ledgerlens.plans import messages

from .conftest import assert_same, duck

WITH_SQL = [
    ("reject_bad_lines", messages.REJECT_BAD_LINES_SQL),
    ("load_bank_lines_typed", messages.LOAD_BANK_LINES_TYPED_SQL),
    ("delivery_report", messages.DELIVERY_REPORT_SQL),
    ("dedupe_redelivered_messages", messages.DEDUPE_REDELIVERED_MESSAGES_SQL),
    ("parse_message_fields", messages.PARSE_MESSAGE_FIELDS_SQL),
    ("lenient_int_values", messages.LENIENT_INT_VALUES_SQL),
    ("cast_numeric_fields", messages.CAST_NUMERIC_FIELDS_SQL),
    ("validate_message_payloads", messages.VALIDATE_MESSAGE_PAYLOADS_SQL),
]


@pytest.mark.parametrize("name,sql", WITH_SQL, ids=[n for n, _ in WITH_SQL])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(messages, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_publish_bank_lines(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = messages.publish_bank_lines(spark, data_dir)
    assert_same(df, duck(data_dir), messages.PUBLISH_BANK_LINES_SQL)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_encode_record_json(spark, request, which):
    from ledgerlens.plans import records
    data_dir = request.getfixturevalue(which)
    df = records.encode_record_json(spark, data_dir)
    assert_same(df, duck(data_dir), records.ENCODE_RECORD_JSON_SQL)


def test_payloads_are_checked_once(spark, sf_small):
    """Keeping the valid records parses no payload again."""
    def parses(df):
        return df._jdf.queryExecution().executedPlan().toString().lower().count("parsejson")

    messages = spark.read.parquet(f"{sf_small}/topic_messages.parquet")
    assert parses(M.typed_message_records(messages)) == parses(messages.select(M.checked_record())) > 0


@pytest.mark.parametrize("end", ["", ',"n":{}'], ids=["flat", "nested"])
def test_flat_and_nested_payloads_have_the_same_fields(spark, end):
    """The payloads are made up for this test."""
    bodies = {r'"a":"x\"\u00e9 ","b":-1.50': ('x"\u00e9 ', "-1.50"), '"b" : true, "a":null': (None, "true"), '"c":"1"': (None, None),
              '"a":"1","a":"2"': None, '"a":01': None, "'a':'1'": None, '"a":NaN': None, '"a":"1",': None}
    texts = {"{" + body + end + "}": want for body, want in bodies.items()}
    texts |= {'{"a":"1"' + end + "}" + more: None for more in ("]", "}", ',"b"', " x", "\f")} | {' {"a":"1"' + end + "}\n": ("1", None)}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", M.payload_struct(F.col("t").cast("binary"), ["a", "b"]).alias("f"))
    assert {r.t: r.f and tuple(r.f) for r in rows.collect()} == texts
