"""Names and types of the customer record and the message envelope."""

from pyspark.sql import types as T

# The seventeen customer-record fields, in export order.
RECORD_FIELDS = (
    "age", "job", "marital", "education", "default", "balance", "housing",
    "loan", "contact", "day", "month", "duration", "campaign", "pdays",
    "previous", "poutcome", "y",
)

# The seven numeric fields, in record order.
NUMERIC_FIELDS = ("age", "balance", "day", "duration", "campaign", "pdays", "previous")

# The nine categorical model features, in record order (the label y excluded).
CATEGORICAL_FIELDS = (
    "job", "marital", "education", "default", "housing", "loan", "contact",
    "month", "poutcome",
)

# Every string field of the record, label included.
STRING_FIELDS = CATEGORICAL_FIELDS + ("y",)

LABEL_FIELD = "y"
KEY_FIELD = "record_id"

# Columns of a message as a Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

RECORD_TOPIC = "newtopic"
PREVIEW_TOPIC = "new_data"
