"""The message topic: a Kafka source, or its offline stand-in, a folder of Parquet message files.

Both give the same columns (``MESSAGE_SCHEMA``), so everything downstream is shared. The Kafka
path is a thin options function; the offline folder is what tests and backfills use.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.records import encode_record
from keyflow.schema import MESSAGE_SCHEMA
from keyflow.storage import path_exists, read_text, write_text


def kafka_options(
    bootstrap_servers: str, topic: str, starting: str = "latest", fail_on_data_loss: bool = False
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``: subscribe to one topic.

    ``starting="latest"`` skips what is already on the topic; ``earliest`` reads everything.
    Offsets that have disappeared are skipped rather than failing the query.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **kw) -> DataFrame:
    """Unbounded scan of a Kafka topic (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, **kw)).load()


def read_message_stream(
    spark: SparkSession,
    folder: str,
    starting: str = "earliest",
    files_per_trigger: int | None = None,
    since=None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Unbounded scan of an offline topic folder of Parquet message files.

    ``starting="earliest"`` reads everything; ``"latest"`` skips the files already present,
    as a Kafka consumer starting at the end does: only files modified after ``since`` are read.
    Without ``since``, the time of the first start counts: it is stored beside ``checkpoint``, so
    that a restarted query also reads what arrived while it was stopped. Files that
    vanish before they are read are skipped (``ignoreMissingFiles``), the offline counterpart of
    tolerating lost offsets. Read progress is recorded in the streaming query's checkpoint.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("ignoreMissingFiles", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    stream = reader.parquet(folder)
    if starting == "latest":
        since = since or _first_start(spark, checkpoint)
        stream = stream.where(F.col("_metadata.file_modification_time") > F.lit(since)).select(
            *MESSAGE_SCHEMA.fieldNames()
        )
    elif starting != "earliest":
        raise ValueError(f"starting must be 'earliest' or 'latest', not {starting!r}")
    return stream


def _first_start(spark: SparkSession, checkpoint: str | None) -> datetime:
    """When the query with this checkpoint first started; now, if it never did."""
    if not checkpoint:
        raise ValueError("starting='latest' needs the query's checkpoint, or since")
    path = f"{checkpoint.rstrip('/')}.started"
    stored = read_text(spark, path)
    if stored:
        return datetime.fromisoformat(stored.strip())
    now = datetime.now(timezone.utc)
    write_text(spark, path, now.isoformat())
    return now


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Batch scan of an offline topic folder."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder)


def to_messages(records: DataFrame, topic: str, partitions: int = 1) -> DataFrame:
    """Records to unkeyed messages: NULL key, UTF-8 JSON value keeping NULL fields.

    Messages spread over ``partitions`` topic partitions by a hash of the value; the offset is
    assigned when the messages are written.
    """
    return records.select(
        F.lit(None).cast("binary").alias("key"),
        encode_record().cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(encode_record()), F.lit(partitions)).cast("int").alias("partition"),
    )


def publish_messages(records: DataFrame, folder: str, topic: str, partitions: int = 1) -> DataFrame:
    """Send each record as one unkeyed message to an offline topic folder, in one write.

    The write is one job whose files appear together when it commits, the counterpart of one
    producer flush at the end. Offsets continue after the folder's current maximum per topic
    partition; inside one write they come from ``monotonically_increasing_id``, so they are
    unique and increasing without funnelling the messages through one task (offsets may have
    gaps, as on a real topic). Returns the written messages as read back from the folder.
    """
    spark = records.sparkSession
    msgs = to_messages(records, topic, partitions).withColumn("local_offset", F.monotonically_increasing_id())
    start = _next_offsets(spark, folder, topic)
    if start is not None:
        # One row per topic partition: bounded by the topic's partition count.
        msgs = msgs.join(F.broadcast(start), "partition", "left")
    else:
        msgs = msgs.withColumn("next_offset", F.lit(None).cast("long"))
    out = msgs.select(
        "key",
        "value",
        "topic",
        "partition",
        (F.col("local_offset") + F.coalesce(F.col("next_offset"), F.lit(0))).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").parquet(folder)
    return read_messages(spark, folder)


def _next_offsets(spark: SparkSession, folder: str, topic: str) -> DataFrame | None:
    if not path_exists(spark, folder):
        return None
    return (
        read_messages(spark, folder)
        .where(F.col("topic") == topic)
        .groupBy("partition")
        .agg((F.max("offset") + 1).alias("next_offset"))
    )
