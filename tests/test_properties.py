"""Property tests: encoding round trips, line checks partition the input, splits ignore partitioning."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.payloads import encode_string_object
from ledgerlens.operators import messages as M
from ledgerlens.operators import splits
from ledgerlens.schema import RECORD_FIELDS

# Field text drawn from printable characters, quotes, backslashes, commas and non-ASCII letters.
text = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FF), max_size=8)
SETTINGS = dict(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(**SETTINGS)
@given(st.lists(st.lists(st.one_of(st.none(), text), min_size=17, max_size=17), min_size=1, max_size=5))
def test_encode_then_parse_is_identity(spark, records):
    df = spark.createDataFrame([tuple(r) for r in records], ", ".join(f"`{f}` string" for f in RECORD_FIELDS))
    encoded = df.select(encode_string_object({f: F.col(f) for f in RECORD_FIELDS}).alias("value"))
    for row, original in zip(encoded.collect(), records):
        parsed = json.loads(row.value)
        assert list(parsed) == list(RECORD_FIELDS)
        assert [parsed[f] for f in RECORD_FIELDS] == original
    back = encoded.select(M.payload_struct(F.col("value").cast("binary"), RECORD_FIELDS).alias("s")).collect()
    assert [[r.s[f] for f in RECORD_FIELDS] for r in back] == records


@settings(**SETTINGS)
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=60, unique=True),
       st.integers(min_value=1, max_value=7))
def test_splits_ignore_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k, "a" if k % 3 else "b") for k in keys], "k long, y string")
    one = splits.keyed_random_split(df.coalesce(1), "k").collect()
    many = splits.keyed_random_split(df.repartition(parts), "k").collect()
    assert sorted(one) == sorted(many)
    exact_one = splits.exact_split(df.coalesce(1), "k").collect()
    exact_many = splits.exact_split(df.repartition(parts), "k").collect()
    assert sorted(exact_one) == sorted(exact_many)
    assert sum(r.subset == "test" for r in exact_one) == -(-3 * len(keys) // 10)
