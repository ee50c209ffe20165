"""Jobs over the JSON Lines exports (``user_lines``) and record exports and lookups.

Input lines arrive as rows (file, line_number, line); :mod:`keyflow.sources.jsonl` classifies them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow import storage
from keyflow.functions.text import clean_partition_value, partition_path
from keyflow.operators import bloom
from keyflow.operators import versions as V
from keyflow.plans.stored import stored_table
from keyflow.schema import PARTITION_COLUMNS, RECORD_FIELDS, TABLE_COLUMNS
from keyflow.sources import jsonl, tables, topic
from keyflow.table import KeyedTable


def load_lines(lines: DataFrame, table: KeyedTable, at=None) -> DataFrame:
    """Load classified lines into ``table`` in one batch: accepted rows as a new base version,
    rejects (file, line_number, raw, reason) to the rejects folder. Returns the loaded rows.

    Versions of one identity are ordered by file, then line number, and the last one wins.
    """
    classified = jsonl.classify_lines(lines)
    acc = classified.where(~F.col("skipped") & F.col("reason").isNull())
    rows = acc.select(
        *[c for c in RECORD_FIELDS if c not in PARTITION_COLUMNS],
        *[clean_partition_value(c).alias(c) for c in PARTITION_COLUMNS],
        (F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()).alias("ingestion_time"),
        F.lit(0).cast("long").alias("batch_id"),
        "line_number",
        "file",
    )
    newest = V.latest_per_key(rows, V.identity_columns(), order_by=["file", "line_number"])
    table.write_base(newest.withColumnRenamed("line_number", "seq").select(*TABLE_COLUMNS), 0)
    rej = classified.where(~F.col("skipped") & F.col("reason").isNotNull()).select(
        "file", "line_number", F.col("line").alias("raw"), "reason"
    )
    table.write_rejects(rej, 0)
    return table.read_optimized()


def bulk_load_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports into a fresh partitioned table in one batch; one row per identity."""
    table = KeyedTable(spark, storage.new_run_dir(spark, "bulk_load"))
    loaded = load_lines(tables.user_lines(spark, folder), table)
    return loaded.select(*RECORD_FIELDS, partition_path().alias("partition_path"))


def jsonl_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot be loaded, with file, line number, raw text and reason."""
    return jsonl.rejected_lines(tables.user_lines(spark, folder))


def publish_jsonl_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Send every accepted line's record (geography as given) as one unkeyed message.

    Messages go to an offline topic folder in one write; the result is what the folder holds.
    """
    acc = jsonl.accepted_lines(tables.user_lines(spark, folder)).select(*RECORD_FIELDS)
    out = storage.new_run_dir(spark, "topic")
    return topic.publish_messages(acc, out, "user-records").select("key", "value")


def probe_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-empty ids of the accepted export lines."""
    acc = jsonl.accepted_lines(tables.user_lines(spark, folder))
    return acc.select("id").where(F.col("id").isNotNull() & (F.col("id") != "")).distinct()


def lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Current records of every probe key, one row per partition that holds it.

    The stored table's files carry Parquet Bloom filters on ``id``; the probe is a semi join,
    so a repeated probe key never repeats rows, and Spark's runtime filter can skip row groups.
    """
    table = stored_table(spark, folder)
    snap = table.read_snapshot()
    return snap.join(probe_ids(spark, folder), "id", "left_semi").select(*TABLE_COLUMNS)


def bloom_key_prefilter(spark: SparkSession, folder: str, fpp: float = bloom.DEFAULT_FPP) -> DataFrame:
    """Whether each probe key might exist in the snapshot, from one Bloom filter per partition.

    Filters share size and hashes, so they merge by OR into the table's filter; no false
    negatives, false positives near ``fpp``. The size comes from a mergeable distinct-count sketch.
    """
    table = stored_table(spark, folder)
    snap = table.read_snapshot()
    n = snap.agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", 12))).collect()[0][0] or 0
    m, k = bloom.size_filter(int(n * 1.1) + 1, fpp)
    per_partition = bloom.build_filters(snap, "id", PARTITION_COLUMNS, m, k)
    merged = bloom.merge_filters(per_partition)
    return bloom.might_contain(probe_ids(spark, folder), "id", merged, m, k)


def write_users_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Export the snapshot as JSON Lines, at most 10,000 records per file, and read it back."""
    from keyflow.plans.views import snapshot_view
    from keyflow.schema import RECORD_SCHEMA

    out = storage.new_run_dir(spark, "export")
    jsonl.write_jsonl(snapshot_view(spark, folder), out)
    return spark.read.schema(RECORD_SCHEMA).json(out)

