"""Message envelopes and payloads: decoding, field reading, validation, delivery.

A payload is decoded, parsed and turned into a struct of the wanted fields
(as text) in one expression: malformed JSON, arrays and
scalars give a NULL struct, missing fields and JSON nulls give NULL fields.

Catalyst pushes filters below projections by substituting the projected
expressions into the predicate, which would repeat the JSON parse once per
column the predicate mentions. Per-row logic that a later filter depends on
is therefore computed inside one ``transform`` lambda over the parsed
struct, so the predicate refers to a single expression and the payload is
parsed at most twice (predicate and projection).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.numbers import lenient_int
from ..functions.payloads import quote_numbers, valid_utf8
from ..schema import NUMERIC_FIELDS, RECORD_FIELDS

MESSAGE_ID = ("topic", "partition", "offset")
# An object, if it is JSON at all, that holds no array and no other object, and that nothing follows.
_FLAT_OBJECT = r"^[ \t\r\n]*+\{[^\[\]{}]*+\}[ \t\r\n]*+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_struct(value: str | Column, fields: Sequence[str]) -> Column:
    """The payload's top-level ``fields`` as text, from one parse of the binary value.

    A string field gives its content, a bare number its digits as written, a nested value its JSON
    text, in which numbers that follow a name are strings. NULL, invalid UTF-8, a repeated key and
    anything but exactly one JSON object give NULL.
    """
    spec = ", ".join(f"`{f}`: string" for f in fields)

    def parse(text: Column) -> Column:
        # The parser ignores what follows a complete value, so the text must parse inside both kinds of bracket.
        listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
        named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
        nested = F.when(named.isNotNull(), F.try_variant_get(listed, "$[0]", f"struct<{spec}>"))
        # Most payloads are flat; their fields are read faster as text than from a variant, which still tells broken ones.
        flat = F.when(F.try_parse_json(text).isNotNull(), F.from_json(text, f"struct<{spec}>"))
        return F.when(text.rlike(_FLAT_OBJECT), flat).otherwise(nested)

    return once(quote_numbers(valid_utf8(_col(value))), parse)


def once(packed: Column, fn: Callable[[Column], Column]) -> Column:
    """``fn(packed)`` with ``packed`` evaluated once however often ``fn`` uses it."""
    return F.element_at(F.transform(F.array(packed), fn), 1)


def read_fields(df: DataFrame, fields: Sequence[str], value: str = "value") -> DataFrame:
    """Add the text of ``fields`` read from the binary ``value`` payload."""
    return (df.withColumn("_fields", payload_struct(value, fields))
              .withColumns({f: F.col("_fields")[f] for f in fields}).drop("_fields"))


def _check(p: Column) -> Column:
    f = p["f"]
    missing = F.lit(False)
    for name in RECORD_FIELDS:
        missing = missing | f[name].isNull()
    bad = F.lit(False)
    for name in NUMERIC_FIELDS:
        bad = bad | lenient_int(f[name]).isNull()
    reason = (F.when(p["tombstone"], "tombstone")
               .when(f.isNull(), "malformed")
               .when(missing, "missing_field")
               .when(bad, "bad_number"))
    return F.struct(reason.alias("reason"), *[f[name].alias(name) for name in RECORD_FIELDS])


def checked_record(value: str = "value") -> Column:
    """Struct of ``reason`` (NULL when the payload is a complete record) and the 17 field texts.

    Reasons, checked in order: 'tombstone' (NULL value), 'malformed' (not one
    JSON object), 'missing_field' (a record field absent or JSON null),
    'bad_number' (a numeric field fails the lenient int rule).
    """
    packed = F.struct(F.col(value).isNull().alias("tombstone"),
                      payload_struct(value, RECORD_FIELDS).alias("f"))
    return once(packed, _check)


def with_problem(df: DataFrame, value: str = "value", out: str = "reason") -> DataFrame:
    """Add the reason a record payload is unusable and the 17 field texts."""
    c = df.withColumn("_checked", checked_record(value))
    return c.withColumns({out: F.col("_checked.reason"),
                          **{f: F.col(f"_checked.`{f}`") for f in RECORD_FIELDS}}).drop("_checked")


def typed_message_records(df: DataFrame, value: str = "value") -> DataFrame:
    """Valid record payloads as typed columns (numbers lenient ints, text as sent).

    A filter isn't pushed below ``explode``, so each payload is parsed and each number read once, not again for the filter.
    """
    fields = df.select("*", F.explode(F.array(payload_struct(value, RECORD_FIELDS))).alias("_fields"))
    typed = [(lenient_int(F.col("_fields")[f]) if f in NUMERIC_FIELDS else F.col("_fields")[f]).alias(f) for f in RECORD_FIELDS]
    rows = fields.select(*df.columns, F.explode(F.array(F.struct(*typed))).alias("_record"))
    return rows.select(*df.columns, "_record.*").na.drop("any", subset=list(RECORD_FIELDS))


def delivery_report(df: DataFrame) -> DataFrame:
    """Per topic and partition: distinct offsets, offset range, first and last time."""
    return (df.groupBy("topic", "partition")
              .agg(F.count_distinct("offset").alias("messages"),
                   F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                   F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))


def dedupe_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); repeated deliveries are equal rows."""
    return df.dropDuplicates(list(MESSAGE_ID))
