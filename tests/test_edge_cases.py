"""Written-out results for inputs that real exports rarely hold. All values are made up."""

import pytest
from ledgerlens.operators.messages import payload_struct

PAYLOADS = {
    '{"age":"1","balance":12.70}': ("1", "12.70"),
    '{"age":1e3,"balance":12.0,"x":"a: 5 \\" 6"}': ("1e3", "12.0"),
    ' {"age":-7,"balance":null} \n': ("-7", None),
    '{"age":{"b":1},"balance":2}': ('{"b":"1"}', "2"),
    '{"age":50,"balance":1e4,"job":"a[b"}': ("50", "1e4"), '{"age":12.70,"balance":1e3,"x":{"y":[1,2.50]}}': ("12.70", "1e3"),
    '{"x":[1,{"y":2}],"age" : 7.10 ,"balance":"a\\": 5, \\"b\\": 6"}': ("7.10", 'a": 5, "b": 6'),
    '{"age":50,"balance":2000,1:2}': None, '{"age":50,"balance":2000,"x":1 2}': None, '{"age":-,"balance":1}': None,
    '{"age":1} trailing': None, '{"age":1}{"age":2}': None, '{"age":1},{"age":2}': None, '{"age":1}],[{"age":2}': None,
    '{"age":1}},{"age":{}': None, '{"age":01}': None, '{"age":1,"age":2}': None, "[1]": None, "5": None, "": None,
}


@pytest.mark.parametrize("payload", PAYLOADS)
def test_payload_is_one_object(spark, payload):
    df = spark.createDataFrame([(payload.encode(),)], "value binary")
    got = df.select(payload_struct("value", ["age", "balance"]).alias("p")).first().p
    assert (got and tuple(got)) == PAYLOADS[payload]


def test_invalid_utf8_is_malformed(spark):
    df = spark.createDataFrame([(b'{"age":"\xff"}',)], "value binary")
    assert df.select(payload_struct("value", ["age"]).alias("p")).first().p is None
