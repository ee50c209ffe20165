"""Declared schemas and column names of the user-record workload.

Every record field is a nullable string: nothing is inferred, so leading zeros in postcodes and
partition values such as ``007`` survive every read and write.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of a user record, in their declared order.
RECORD_FIELDS = [
    "id",
    "firstname",
    "lastname",
    "email",
    "phone",
    "dob",
    "address",
    "city",
    "state",
    "zipcode",
    "country",
]

# Partition levels of the table, outermost first.
PARTITION_COLUMNS = ["country", "state", "city"]

# Columns that order the versions of one record: the newest has the greatest values.
VERSION_ORDER = ["ingestion_time", "batch_id", "seq"]

# Stored table row: the record, then its version columns.
TABLE_COLUMNS = RECORD_FIELDS + VERSION_ORDER

# Value written for a missing or empty partition value.
UNKNOWN = "unknown"

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])

TABLE_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [
        T.StructField("ingestion_time", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("seq", T.LongType(), True),
    ]
)

# Raw messages as a topic source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Columns that identify one message on a topic.
MESSAGE_POSITION = ["topic", "partition", "offset"]

# One line of a JSON Lines export.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# A rejected input: where it came from, its raw text and why it was refused.
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("raw", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

GEOGRAPHY_SCHEMA = T.StructType(
    [
        T.StructField("geo_id", T.IntegerType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("zip_prefix", T.StringType(), True),
    ]
)

# Reasons a message or line is refused.
MALFORMED = "malformed"
MISSING_KEY = "missing_key"
