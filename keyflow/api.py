"""The public operators, one function per capability, with the names used across the docs.

Each is a thin entry to the implementation in ``functions``, ``operators``, ``sources``,
``table`` or ``streaming``; all take and return DataFrames (or a started streaming query), so
batch and streaming share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import records as _records
from keyflow.functions import text as _text
from keyflow.operators import bloom as _bloom
from keyflow.operators import generate as _gen
from keyflow.operators import layout as _layout
from keyflow.operators import messages as _msgs
from keyflow.operators import versions as _versions
from keyflow.schema import PARTITION_COLUMNS, RECORD_FIELDS, RECORD_SCHEMA
from keyflow.sources import jsonl as _jsonl
from keyflow.sources import topic as _topic
from keyflow.streaming import ingest as _ingest
from keyflow.table import KeyedTable

# ----- scans, sources and sinks -----------------------------------------------------------


def read_jsonl(spark: SparkSession, path: str, schema=RECORD_SCHEMA, strict: bool = False) -> DataFrame:
    """Scan JSON Lines with a declared schema; ``strict`` fails on the first malformed line."""
    return spark.read.schema(schema).option("mode", "FAILFAST" if strict else "PERMISSIVE").json(path)


def write_jsonl(df: DataFrame, path: str, rows_per_file: int = _jsonl.ROWS_PER_FILE) -> None:
    """Overwrite a JSON Lines export, at most ``rows_per_file`` records per file, NULLs kept."""
    _jsonl.write_jsonl(df, path, rows_per_file)


def publish_messages(df: DataFrame, target: str, topic: str = "user-records", partitions: int = 1) -> DataFrame:
    """Send each record as one unkeyed message to an offline topic folder, in one write."""
    return _topic.publish_messages(df, target, topic, partitions)


def read_message_stream(spark: SparkSession, source: str, starting: str = "latest", fail_on_data_loss: bool = False,
                        files_per_trigger: int | None = None, bootstrap_servers: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Unbounded scan of a topic: Kafka when ``bootstrap_servers`` is given, else an offline folder.

    An offline folder read from ``latest`` needs the query's ``checkpoint`` to remember where it began.
    """
    if bootstrap_servers:
        return _topic.read_kafka_stream(spark, bootstrap_servers, source, starting=starting,
                                        fail_on_data_loss=fail_on_data_loss)
    return _topic.read_message_stream(spark, source, starting=starting, files_per_trigger=files_per_trigger,
                                      checkpoint=checkpoint)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write rows as one folder per partition value, redistributed with ``rebalance``."""
    parts = partition_by or PARTITION_COLUMNS
    df.hint("rebalance", *parts).write.mode("overwrite").partitionBy(*parts).parquet(path)


def read_by_name(spark: SparkSession, path: str | list[str], schema) -> DataFrame:
    """Scan Parquet matching columns by name under a declared schema (missing columns read NULL)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(schema).parquet(*paths)


def publish_views(table: KeyedTable) -> None:
    """Register ``users``, ``users_rt`` (snapshot) and ``users_ro`` (read-optimised) for SQL."""
    table.publish_views()


def generate_users(spark: SparkSession, n: int, geography: DataFrame, seed: int, as_of: str = "2026-03-01") -> DataFrame:
    """``n > 0`` synthetic users, the same for one seed at any parallelism."""
    return _gen.generate_users(spark, n, geography, seed, as_of)


# ----- projections and scalar functions ---------------------------------------------------


def decode_value(df: DataFrame, col: str = "value") -> DataFrame:
    """Message bytes to text (``text``), invalid UTF-8 becoming U+FFFD."""
    return df.withColumn("text", _text.decode_utf8(col))


def parse_json(df: DataFrame, col: str = "text") -> DataFrame:
    """Text to the record struct ``data`` (fields plus ``corrupt``), permissively."""
    return df.withColumn("data", _records.parse_record(col))


def flatten_record(df: DataFrame) -> DataFrame:
    """Struct fields of ``data`` to top-level columns."""
    return df.select(*[c for c in df.columns if c != "data"], *[F.col("data")[f].alias(f) for f in RECORD_FIELDS])


def stamp_ingestion_time(df: DataFrame, at: Column | None = None) -> DataFrame:
    return _msgs.stamp_ingestion_time(df, at)


def fill_unknown(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return _msgs.fill_unknown_partitions(df, cols)


def sanitize_partition_values(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return _msgs.sanitize_partition_values(df, cols)


def with_key_and_path(df: DataFrame, key: str | list[str] = "id", partition_by: list[str] | None = None,
                      hive_style: bool = False) -> DataFrame:
    """Adds ``record_key`` (the key fields joined by ``,``; the fields themselves stay separate
    for grouping) and ``partition_path``: bare ``a/b/c``, or ``country=a/state=b/city=c`` with
    ``hive_style``."""
    keys = [key] if isinstance(key, str) else list(key)
    path = _text.hive_path(partition_by) if hive_style else _text.partition_path(partition_by)
    return df.withColumn("record_key", F.concat_ws(",", *[F.col(k) for k in keys])).withColumn("partition_path", path)


def encode_json(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Adds ``value``: the record as UTF-8 JSON bytes, NULL fields written as ``null``."""
    return df.withColumn("value", _records.encode_record(fields).cast("binary"))


def synthetic_ids(df: DataFrame, seed: int, row_col: str = "row_number") -> DataFrame:
    return df.withColumn("id", _gen.synthetic_ids(F.col(row_col), seed))


def synthetic_birth_dates(df: DataFrame, as_of: str, min_age: int = 20, max_age: int = 30, seed: int = 0,
                          row_col: str = "row_number") -> DataFrame:
    return df.withColumn("dob", _gen.synthetic_birth_dates(F.col(row_col), seed, as_of, min_age, max_age))


def single_line_address(df: DataFrame, col: str = "address") -> DataFrame:
    return df.withColumn(col, _text.single_line(col))


# ----- joins -------------------------------------------------------------------------------


def assign_geography(df: DataFrame, geography: DataFrame, seed: int, row_col: str = "row_number") -> DataFrame:
    return _gen.assign_geography(df, geography, seed, row_col)


# ----- keyed-table operators and upkeep ----------------------------------------------------


def latest_per_key(df: DataFrame, identity: list[str], order_by: list[str] | None = None) -> DataFrame:
    return _versions.latest_per_key(df, identity, order_by)


def upsert(current: DataFrame, changes: DataFrame, key: str = "id", partition_by: list[str] | None = None) -> DataFrame:
    """Upsert with the key scoped to its partition."""
    return _versions.upsert(current, changes, key, _versions.PARTITION_SCOPE, partition_by)


def upsert_with_move(current: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Upsert with the key alone as identity: a record whose partition changes leaves the old one."""
    return _versions.upsert(current, changes, key, _versions.GLOBAL_SCOPE)


def read_snapshot(table: KeyedTable) -> DataFrame:
    return table.read_snapshot()


def read_optimized(table: KeyedTable) -> DataFrame:
    return table.read_optimized()


def compact(table: KeyedTable) -> int | None:
    return table.compact()


def expire_versions(table: KeyedTable, keep: int = 2) -> DataFrame:
    """Retained and obsolete versions; ``table.obsolete_folders(keep)`` lists what may be removed."""
    return table.version_status(keep)


def bucket_by_key(df: DataFrame, key: str = "id", buckets: int = _layout.DEFAULT_BUCKETS) -> DataFrame:
    return _layout.bucket_by_key(df, key, buckets)


def rewrite_small_files(table: KeyedTable, target_bytes: int = 134217728) -> DataFrame:
    return table.rewrite_small_files(target_bytes)


def zorder_layout(df: DataFrame, cols: list[str] | None = None, bits: int = _layout.ZORDER_BITS) -> DataFrame:
    return _layout.zorder_values(df, cols, bits)


def column_stats(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    return _layout.column_stats(df, cols, by)


def lookup_keys(table: KeyedTable, keys: DataFrame, key: str = "id") -> DataFrame:
    """Current rows of the given keys (a semi join; files carry Bloom filters on the key)."""
    return table.read_snapshot().join(keys.select(key).distinct(), key, "left_semi")


def key_prefilter(table: KeyedTable, keys: DataFrame, key: str = "id", fpp: float = _bloom.DEFAULT_FPP) -> DataFrame:
    """Whether each key might be in the table, from per-partition Bloom filters merged by OR."""
    snap = table.read_snapshot()
    n = snap.agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, 12))).collect()[0][0] or 0
    m, k = _bloom.size_filter(int(n * 1.1) + 1, fpp)
    merged = _bloom.merge_filters(_bloom.build_filters(snap, key, table.partition_by, m, k))
    return _bloom.might_contain(keys, key, merged, m, k)


# ----- aggregations ------------------------------------------------------------------------


def batch_row_count(df: DataFrame) -> int:
    return df.count()


def partitions_touched(df: DataFrame, partition_by: list[str] | None = None) -> int:
    return df.select(*(partition_by or PARTITION_COLUMNS)).distinct().count()


def running_total(batches: DataFrame) -> DataFrame:
    """Adds ``total``: cumulative ``rows`` over a one-row-per-batch table, in batch order."""
    from pyspark.sql import Window

    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return batches.withColumn("total", F.sum("rows").over(w).cast("long"))


def count_rows(spark: SparkSession, view: str) -> int:
    return spark.table(view).count()


# ----- queries -----------------------------------------------------------------------------


def scan_view(spark: SparkSession, view: str) -> DataFrame:
    return spark.table(view)


def preview(spark: SparkSession, view: str, n: int = 10) -> DataFrame:
    return spark.table(view).limit(n)


def filter_by_partition(spark: SparkSession, view: str, values: dict, cols: list[str], n: int | None = None) -> DataFrame:
    """Equality on partition columns (all of ``values``), pruned at the scan."""
    cond = F.lit(True)
    for c, v in values.items():
        cond = cond & (F.col(c) == F.lit(v))
    out = spark.table(view).where(cond).select(*cols)
    return out.limit(n) if n else out


def filter_by_partition_path(spark: SparkSession, view: str, path: str, cols: list[str], n: int = 5) -> DataFrame:
    return spark.table(view).where(F.col("partition_path") == F.lit(path)).select(*cols).limit(n)


def latest_in_partition(spark: SparkSession, view: str, values: dict, k: int = 5) -> DataFrame:
    """The ``k`` most recently ingested rows of one partition, newest first, ties by id."""
    cond = F.lit(True)
    for c, v in values.items():
        cond = cond & (F.col(c) == F.lit(v))
    return (
        spark.table(view).where(cond).orderBy(F.col("ingestion_time").desc(), F.col("id").asc()).limit(k)
        .select("firstname", "email", "state", "city", "ingestion_time")
    )


# ----- streaming ---------------------------------------------------------------------------


def stream_upsert(stream: DataFrame, table: KeyedTable, checkpoint: str, trigger: str = "10 seconds", **kw):
    """Start the streaming ingest of a message stream into ``table``."""
    return _ingest.stream_ingest(stream, table, checkpoint, trigger=trigger, **kw)


def resume_stream(stream: DataFrame, table: KeyedTable, checkpoint: str, **kw):
    """Restart the ingest from ``checkpoint``; batch outputs are replay-safe."""
    return _ingest.stream_ingest(stream, table, checkpoint, **kw)


def skip_empty_batch(df: DataFrame) -> bool:
    """True when a micro-batch has no rows: the ingest then writes nothing and totals stay."""
    return df.limit(1).count() == 0


def split_rejects(messages: DataFrame) -> DataFrame:
    """Distinct messages with ``outcome`` and ``reason`` (NULL when accepted)."""
    return _msgs.classify_messages(messages)
