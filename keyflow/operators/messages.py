"""From raw topic messages to accepted records and rejects.

The steps mirror the ingest: de-duplicate re-copied messages, decode, parse, split off the
rejects, then clean the partition values. Everything is a projection except the de-duplication,
which shuffles once on the message position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.records import parse_record, reject_reason
from keyflow.functions.text import clean_partition_value, decode_utf8, fill_unknown, sanitize
from keyflow.schema import MESSAGE_POSITION, PARTITION_COLUMNS, RECORD_FIELDS


def dedupe_messages(messages: DataFrame, count_copies: bool = False) -> DataFrame:
    """One row per topic position (topic, partition, offset).

    Copies at one position are equal in every column, so any copy stands for the message.
    ``count_copies`` adds ``copies``: the number of rows at that position. The aggregation is
    partial-then-final, so a hot position is combined map-side before the shuffle.
    """
    if not count_copies:
        return messages.dropDuplicates(MESSAGE_POSITION)
    other = [c for c in messages.columns if c not in MESSAGE_POSITION]
    return messages.groupBy(*MESSAGE_POSITION).agg(
        *[F.first(c).alias(c) for c in other], F.count(F.lit(1)).alias("copies")
    ).select(*messages.columns, "copies")


def decode_values(messages: DataFrame) -> DataFrame:
    """Adds ``text``: the value decoded as UTF-8, each invalid byte sequence becoming U+FFFD."""
    return messages.withColumn("text", decode_utf8("value"))


def parse_messages(messages: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the eleven record fields and ``corrupt`` parsed from ``text_col``."""
    parsed = parse_record(text_col)
    return messages.withColumn("_p", parsed).select(
        *messages.columns, *[F.col("_p")[f].alias(f) for f in RECORD_FIELDS], F.col("_p.corrupt").alias("corrupt")
    )


def with_reject_reason(parsed: DataFrame) -> DataFrame:
    """Adds ``reason`` (``malformed``, ``missing_key`` or NULL) and ``outcome``."""
    st = F.struct(F.col("id"), F.col("corrupt"))
    return parsed.withColumn("reason", reject_reason(st)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )


def fill_unknown_partitions(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NULL partition values become ``unknown``; nothing else changes."""
    return df.withColumns({c: fill_unknown(c) for c in cols or PARTITION_COLUMNS})


def sanitize_partition_values(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each character other than an ASCII letter, digit, ``-`` or ``_`` becomes one ``_``."""
    return df.withColumns({c: sanitize(c) for c in cols or PARTITION_COLUMNS})


def clean_partitions(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Stored partition values: fill, sanitise, and map an empty result to ``unknown``."""
    return df.withColumns({c: clean_partition_value(c) for c in cols or PARTITION_COLUMNS})


def classify_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages with their decoded text, parsed fields, ``reason`` and ``outcome``.

    This is the common front half of every message job.
    """
    return with_reject_reason(parse_messages(decode_values(dedupe_messages(messages))))


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def accepted_records(messages: DataFrame) -> DataFrame:
    """Accepted distinct messages with cleaned partition values."""
    return clean_partitions(accepted(classify_messages(messages)))


def stamp_ingestion_time(df: DataFrame, at: Column | None = None) -> DataFrame:
    """Adds ``ingestion_time``: the processing time, one value for the whole batch.

    ``current_timestamp`` is fixed per query (and per micro-batch in a stream); ``at`` injects a
    fixed instant for repeatable runs.
    """
    return df.withColumn("ingestion_time", at if at is not None else F.current_timestamp())
