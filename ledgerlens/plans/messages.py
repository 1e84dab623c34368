"""Batch jobs over export lines (``bank_lines``) and the message dump (``topic_messages``).

``*_SQL`` constants state the same results in SQL over views named like the
tables; the test suite runs them on DuckDB against the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.numbers import decimal_double, lenient_int
from ..functions.payloads import decode_utf8
from ..operators import lines as L
from ..operators import messages as M
from ..schema import NUMERIC_FIELDS, RECORD_FIELDS, RECORD_TOPIC
from ..session import scratch_path
from ..sources.tables import bank_lines as _bank_lines, spread, topic_messages
from ..sources.topics import FileTransport

# ------------------------------------------------------------ export lines

def bank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(_bank_lines(spark, data_dir))


# Field splitting in SQL: JVM-style split (trailing empty fields dropped), then trim.
_FIELDS_SQL = r"""
fl AS (SELECT file_name, line_no, line,
              CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                   ELSE list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
                                       lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
              END AS fields
       FROM bank_lines WHERE line_no <> 1)"""

REJECT_BAD_LINES_SQL = f"""
WITH {_FIELDS_SQL}
SELECT file_name, line_no, CAST(len(fields) AS INTEGER) AS field_count, line FROM fl WHERE len(fields) <> 17
"""


def reject_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines without exactly 17 fields, with the count found."""
    _, rejected = L.check_field_count(bank_lines(spark, data_dir))
    return rejected.select("file_name", "line_no", "field_count", "line")


def lenient_sql(x: str) -> str:
    t = rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
            f"COALESCE(NULLIF(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END")


LOAD_BANK_LINES_TYPED_SQL = (
    f"WITH {_FIELDS_SQL} SELECT file_name, line_no, "
    + ", ".join((lenient_sql(f"NULLIF(fields[{i + 1}], '')") if n in NUMERIC_FIELDS
                 else f"NULLIF(fields[{i + 1}], '')") + f' AS "{n}"'
                for i, n in enumerate(RECORD_FIELDS))
    + " FROM fl WHERE len(fields) = 17")


def load_bank_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid export lines as typed records; bad lines are written to a quarantine folder.

    One pass splits and types the lines into a table partitioned by status;
    ``status=rejected`` (field count and original line) is the quarantine.
    """
    table = scratch_path(spark, "bank_lines_typed")
    checked = L.with_fields(L.candidate_lines(bank_lines(spark, data_dir)))
    ok = F.col("field_count") == len(RECORD_FIELDS)
    (checked.select("file_name", "line_no", *L.typed_fields("fields", ok),
                    F.when(~ok, F.col("field_count")).alias("field_count"),
                    F.when(~ok, F.col("line")).alias("line"),
                    F.when(ok, "valid").otherwise("rejected").alias("status"))
            .write.mode("errorifexists").partitionBy("status").parquet(table))
    return spark.read.parquet(f"{table}/status=valid").select("file_name", "line_no", *RECORD_FIELDS)


PUBLISH_BANK_LINES_SQL = (
    f"WITH {_FIELDS_SQL} SELECT file_name, line_no, json_object("
    + ", ".join(f"'{n}', fields[{i + 1}]" for i, n in enumerate(RECORD_FIELDS))
    + ")::VARCHAR AS value FROM fl WHERE len(fields) = 17")


def publish_lines(lines: DataFrame, transport, staging: str, topic: str = RECORD_TOPIC) -> DataFrame:
    """Publish every valid line as a JSON message with a NULL key.

    Lines are split and checked in one pass that writes ``staging``:
    ``status=valid`` holds the messages with the line they came from,
    ``status=rejected`` is the quarantine of lines without 17 fields (with
    their field count). The transport is then fed from the staged messages,
    and those are returned.
    """
    checked = L.with_fields(L.candidate_lines(lines))
    ok = F.col("field_count") == len(RECORD_FIELDS)
    (checked.select("file_name", "line_no", "field_count",
                    F.when(~ok, F.col("line")).alias("line"),
                    F.when(ok, L.fields_as_json()).alias("value"),
                    F.when(ok, "valid").otherwise("rejected").alias("status"))
            .write.mode("errorifexists").partitionBy("status").parquet(staging))
    messages = lines.sparkSession.read.parquet(f"{staging}/status=valid").select("file_name", "line_no", "value")
    transport.publish(messages.select("file_name", "line_no", F.lit(None).cast("binary").alias("key"),
                                      F.col("value").cast("binary").alias("value")), topic,
                      id_cols=("file_name", "line_no"))
    return messages


def publish_bank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines to one JSON message each on topic newtopic.

    Messages go to a file transport under the checkpoint folder, bad lines to
    a quarantine folder, and the delivery report is printed.
    """
    transport = FileTransport(scratch_path(spark, "topics"))
    messages = publish_lines(bank_lines(spark, data_dir), transport, scratch_path(spark, "bank_lines_outbox"))
    for r in M.delivery_report(transport.read(spark, RECORD_TOPIC)).orderBy("partition").collect():
        print(f"{r['topic']}[{r['partition']}]: {r['messages']} messages, "
              f"offsets {r['min_offset']}..{r['max_offset']}")
    return messages


# ----------------------------------------------------------- message dump

DELIVERY_REPORT_SQL = """
SELECT topic, partition, count(DISTINCT "offset") AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_messages GROUP BY topic, partition
"""


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and offset range per topic and partition, repeats counted once."""
    return M.delivery_report(topic_messages(spark, data_dir))


DEDUPE_REDELIVERED_MESSAGES_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, "timestamp" FROM topic_messages
"""


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message exactly once, written as a table and read back."""
    out = scratch_path(spark, "messages_deduped")
    deduped = M.dedupe_messages(topic_messages(spark, data_dir))
    deduped.select("topic", "partition", "offset", "key", "value", "timestamp") \
        .write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# The payload text when it is one JSON object, else NULL.
_OBJECT_SQL = ("CASE WHEN json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) = 'OBJECT' "
               "THEN decode(value) END")


def json_field_sql(f: str) -> str:
    return f"json_extract_string({_OBJECT_SQL}, '$.\"{f}\"')"


PARSE_MESSAGE_FIELDS_SQL = f"""
SELECT partition, "offset", decode(key) AS key, {json_field_sql('age')} AS age, {json_field_sql('balance')} AS balance
FROM topic_messages WHERE topic = 'newtopic'
"""


def record_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(topic_messages(spark, data_dir).where(F.col("topic") == RECORD_TOPIC))


def parse_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded key and the age and balance texts of every newtopic message."""
    df = M.read_fields(record_messages(spark, data_dir), ["age", "balance"])
    return df.select("partition", "offset", decode_utf8("key").alias("key"), "age", "balance")


LENIENT_INT_VALUES_SQL = f"""
SELECT text, {lenient_sql('text')} AS value
FROM (SELECT DISTINCT {json_field_sql('balance')} AS text FROM topic_messages WHERE topic = 'newtopic')
WHERE text IS NOT NULL
"""


def lenient_int_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct balance text of newtopic payloads and its lenient integer."""
    texts = M.read_fields(record_messages(spark, data_dir), ["balance"]) \
        .select(F.col("balance").alias("text")).where(F.col("text").isNotNull()).distinct()
    return texts.select("text", lenient_int("text").alias("value"))


def _double_sql(x: str) -> str:
    t = rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


CAST_NUMERIC_FIELDS_SQL = ("SELECT partition, \"offset\", "
                           + ", ".join(f"{_double_sql(json_field_sql(f))} AS {f}" for f in NUMERIC_FIELDS)
                           + " FROM topic_messages WHERE topic = 'newtopic'")


def cast_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven numeric fields of newtopic payloads as doubles; bad text is NULL."""
    df = M.read_fields(record_messages(spark, data_dir), list(NUMERIC_FIELDS))
    return df.select("partition", "offset", *[decimal_double(f).alias(f) for f in NUMERIC_FIELDS])


def payload_problem_sql() -> str:
    missing = " OR ".join(f"{json_field_sql(f)} IS NULL" for f in RECORD_FIELDS)
    bad = " OR ".join(f"{lenient_sql(json_field_sql(f))} IS NULL" for f in NUMERIC_FIELDS)
    return (f"CASE WHEN value IS NULL THEN 'tombstone' "
            f"WHEN {_OBJECT_SQL} IS NULL THEN 'malformed' "
            f"WHEN {missing} THEN 'missing_field' WHEN {bad} THEN 'bad_number' END")


VALIDATE_MESSAGE_PAYLOADS_SQL = f"""
SELECT partition, "offset", reason IS NULL AS valid, reason
FROM (SELECT partition, "offset", {payload_problem_sql()} AS reason FROM topic_messages WHERE topic = 'newtopic')
"""


def record_columns_sql() -> str:
    return ", ".join((lenient_sql(json_field_sql(f)) if f in NUMERIC_FIELDS else json_field_sql(f)) + f' AS "{f}"'
                     for f in RECORD_FIELDS)


# Valid newtopic messages as typed records, each (partition, offset) once.
MESSAGE_RECORDS_SQL = (
    f"SELECT DISTINCT partition, \"offset\", \"timestamp\", {record_columns_sql()}"
    f" FROM topic_messages WHERE topic = 'newtopic' AND ({payload_problem_sql()}) IS NULL")


def validate_payloads(df: DataFrame) -> DataFrame:
    return M.with_problem(df).select("partition", "offset", F.col("reason").isNull().alias("valid"), "reason",
                                     "value")


def validate_message_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every newtopic payload checked for a complete record; failures are quarantined.

    One pass writes the results partitioned by ``valid``; the ``valid=false``
    folder, which also keeps the raw payloads, is the quarantine.
    """
    table = scratch_path(spark, "payload_checks")
    checked = validate_payloads(record_messages(spark, data_dir))
    checked.select("partition", "offset", "reason", F.when(~F.col("valid"), F.col("value")).alias("value"),
                   "valid").write.mode("errorifexists").partitionBy("valid").parquet(table)
    return spark.read.parquet(table).select("partition", "offset", F.col("valid").cast("boolean"), "reason")
