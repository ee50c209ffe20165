"""Table upkeep and layout jobs: compaction, version expiry, file sizing, bucketing, Z-order,
write and read-back, and the synthetic-data generator.
"""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow import storage
from keyflow.operators import generate as G
from keyflow.operators import layout
from keyflow.operators import versions as V
from keyflow.plans.stored import load_table
from keyflow.plans.views import COMPACT_EVERY, snapshot_view
from keyflow.schema import PARTITION_COLUMNS, RECORD_FIELDS, TABLE_COLUMNS, TABLE_SCHEMA
from keyflow.sources import jsonl, tables
from keyflow.table import KeyedTable

_log = logging.getLogger(__name__)

# Defaults of the generator jobs.
GENERATE_SEED = 42
AS_OF = "2026-03-01"


def _with_field(schema: T.StructType, name: str, dtype) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(name, dtype, True)])


def _topic_size(spark: SparkSession, folder: str) -> int:
    """Rows on the topic: generator jobs produce as many users, so a load test grows with it."""
    return tables.user_messages(spark, folder).count()


def compact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fold every pending batch into a new base version now; returns the new base.

    The table is loaded into a fresh folder (compaction changes it), compacted as scheduled,
    then compacted once more to fold the pending batches. Only touched partitions get the new
    version, marked complete after all its files are written.
    """
    table = load_table(spark, storage.new_run_dir(spark, "compact"), folder)
    table.compact()
    return table.read_optimized().select(*TABLE_COLUMNS)


def bucketed_compaction(spark: SparkSession, folder: str, buckets: int = layout.DEFAULT_BUCKETS) -> DataFrame:
    """Fold all change batches into a base that is stored by partition and key bucket.

    Only buckets with changes are rewritten. Returns the new base with each row's bucket and the
    version of that bucket within its partition: the newest batch that changed it, or 0.
    """
    table = KeyedTable(spark, storage.new_run_dir(spark, "buckets"), buckets=buckets)
    changes = tables.distinct_changes(spark, folder)
    table.import_history(tables.user_base(spark, folder), changes)
    table.compact()
    bucket = layout.bucket_of("id", buckets).alias("bucket")
    newest = changes.groupBy(*PARTITION_COLUMNS, bucket).agg(F.max("batch_id").alias("base_version"))
    rows = table.read_optimized().select(*TABLE_COLUMNS, bucket)
    # One row per stored bucket: broadcast, so that a large city's rows stay spread over the tasks.
    return rows.join(F.broadcast(newest), [*PARTITION_COLUMNS, "bucket"], "left").select(
        *TABLE_COLUMNS, "bucket", F.coalesce("base_version", F.lit(0)).alias("base_version")
    )


def auto_clean_table(spark: SparkSession, folder: str, keep: int = 2) -> DataFrame:
    """Apply the change log batch by batch, and after each compaction delete what no reader needs.

    Every partition keeps its ``keep`` newest base versions and the changes after the oldest of them,
    so storage stays bounded. Returns for each batch whether compaction followed, how many base
    versions and groups of changes are stored over all partitions, and how many were deleted.
    """
    changes = tables.distinct_changes(spark, folder)
    table = KeyedTable(spark, storage.new_run_dir(spark, "clean"), shared_files=True)
    table.import_history(tables.user_base(spark, folder), changes)
    touched = changes.select("batch_id", *PARTITION_COLUMNS).distinct().groupBy("batch_id").count()
    stored = Counter(base=_pieces(table, 0))
    rows = []
    for position, batch in enumerate(touched.orderBy("batch_id").collect(), start=1):  # one row per batch
        stored["changes"] += batch["count"]
        deleted, compacted = Counter(), position % COMPACT_EVERY == 0
        if compacted:
            table.compact(upto=batch.batch_id)
            stored["base"] += _pieces(table, batch.batch_id)
            deleted = table.clean(keep)
            stored.subtract(deleted)
        rows.append((batch.batch_id, compacted, stored["base"], stored["changes"], deleted.total()))
    return spark.createDataFrame(rows, "batch_id long, compacted boolean, base_versions long, change_groups long, deleted long")


def _pieces(table: KeyedTable, through: int) -> int:
    return table.spark.read.parquet(f"{table.placed_dir}/through={through}").count()


def compaction_cost_per_batch(spark: SparkSession, folder: str, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """What each scheduled compaction rewrites, to choose the interval for a large table.

    The compactions really run, and files, bytes and rows are those of the files they wrote. For a
    batch that no compaction follows, all counts are 0.
    """
    table = KeyedTable(spark, storage.new_run_dir(spark, "cost"), compact_every=compact_every)
    table.import_history(tables.user_base(spark, folder), tables.distinct_changes(spark, folder))
    changes = table.read_changes()  # stored without repeats
    groups = V.compaction_groups(changes, compact_every).select("batch_id", "after_batch")
    for row in groups.select("after_batch").distinct().dropna().orderBy("after_batch").collect():  # one row per compaction
        table.compact(upto=row.after_batch)
    places = changes.join(groups, "batch_id").select("after_batch", *PARTITION_COLUMNS, "id").distinct()
    changed = places.groupBy("after_batch").agg(
        F.count_distinct(F.struct(*PARTITION_COLUMNS)).alias("partitions"), F.count("*").alias("changed_rows")
    )
    written = table.written_files().groupBy(F.col("through").alias("after_batch")).agg(
        F.sum("rows").alias("rewritten_rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes")
    )
    counts = ["partitions", "changed_rows", "rewritten_rows", "files", "bytes"]
    cost = changed.join(written, "after_batch").withColumnRenamed("after_batch", "batch_id")
    batches = groups.select("batch_id", F.coalesce(F.col("batch_id") == F.col("after_batch"), F.lit(False)).alias("compacted"))
    return batches.join(cost, "batch_id", "left").select("batch_id", "compacted", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))


def _upserted(spark: SparkSession, folder: str, scope: str) -> DataFrame:
    table = KeyedTable(spark, storage.new_run_dir(spark, "upsert"), scope=scope, compact_every=COMPACT_EVERY)
    table.import_history(tables.user_base(spark, folder), tables.distinct_changes(spark, folder))
    table.compact()
    return table.read_optimized()


def upsert_partition_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all change batches into the stored table, rewriting only partitions with changes.

    A key seen in a second partition gets a second row there, and its old row stays.
    """
    return _upserted(spark, folder, V.PARTITION_SCOPE)


def upsert_global_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all change batches into the stored table; a moved record leaves its old partition."""
    return _upserted(spark, folder, V.GLOBAL_SCOPE)


def expire_versions(spark: SparkSession, folder: str, keep: int = 2) -> DataFrame:
    """Retained and obsolete stored versions under the full compaction history, keeping
    ``keep`` base versions per partition.

    History: version 0 for each partition of the base; a compaction after every second
    non-empty batch writes version b (the batch it follows) for each partition with change rows
    since the previous compaction. Computed from the inputs without replaying the history.
    """
    base = tables.user_base(spark, folder)
    changes = tables.distinct_changes(spark, folder)
    groups = V.compaction_groups(changes, COMPACT_EVERY)
    v0 = base.select(*PARTITION_COLUMNS).distinct().withColumn("version", F.lit(0).cast("long"))
    compacted = (
        changes.join(groups.where(F.col("after_batch").isNotNull()).select("batch_id", "after_batch"), "batch_id")
        .select(*PARTITION_COLUMNS, F.col("after_batch").alias("version"))
        .distinct()
    )
    from pyspark.sql import Window

    versions = v0.unionByName(compacted)
    w = Window.partitionBy(*PARTITION_COLUMNS).orderBy(F.col("version").desc())
    ranked = versions.withColumn("_rank", F.row_number().over(w))
    base_rows = ranked.select(
        F.lit("base").alias("kind"),
        *PARTITION_COLUMNS,
        "version",
        F.when(F.col("_rank") <= keep, F.lit("retained")).otherwise(F.lit("obsolete")).alias("status"),
    )
    min_kept = ranked.where(F.col("_rank") <= keep).groupBy(*PARTITION_COLUMNS).agg(F.min("version").alias("_min"))
    ch = changes.select(*PARTITION_COLUMNS, F.col("batch_id").alias("version")).distinct()
    ch_rows = ch.join(min_kept, PARTITION_COLUMNS, "left").select(
        F.lit("changes").alias("kind"),
        *PARTITION_COLUMNS,
        "version",
        F.when(F.col("version") <= F.col("_min"), F.lit("obsolete")).otherwise(F.lit("retained")).alias("status"),
    )
    return base_rows.unionByName(ch_rows)


def write_partitioned_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the snapshot one folder per (country, state, city) and read it back, declared schema."""
    table = KeyedTable(spark, storage.new_run_dir(spark, "write"))
    table.write_base(snapshot_view(spark, folder).select(*TABLE_COLUMNS), 0)
    return table.read_optimized()


def read_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row of both tables, columns matched by name under the declared schema."""
    return spark.read.schema(TABLE_SCHEMA).parquet(
        tables.table_path(folder, "user_base"), tables.table_path(folder, "user_changes")
    )


def rewrite_small_files(spark: SparkSession, folder: str, target_bytes: int = 134217728) -> DataFrame:
    """Rewrite partitions with undersized files into files near ``target_bytes``; read back."""
    table = load_table(spark, storage.new_run_dir(spark, "rewrite"), folder)
    table.compact()
    report = table.rewrite_small_files(target_bytes)
    totals = report.agg(
        F.sum("files_before").alias("files_before"), F.sum("bytes_before").alias("bytes_before"),
        F.sum("files_after").alias("files_after"), F.sum("bytes_after").alias("bytes_after"),
    ).collect()[0]
    _log.info("small-file rewrite: %s", totals.asDict())
    return table.read_optimized().select(*TABLE_COLUMNS)


def bucket_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows with their bucket (0 to 7), stored grouped into files by bucket."""
    snap = snapshot_view(spark, folder)
    out = storage.new_run_dir(spark, "buckets")
    layout.write_bucketed(snap.select(*TABLE_COLUMNS), out)
    back = spark.read.schema(_with_field(TABLE_SCHEMA, "bucket", T.IntegerType())).parquet(out)
    return back.select("id", "country", "state", "city", "bucket")


def zorder_layout(spark: SparkSession, folder: str, cols: list[str] | None = None) -> DataFrame:
    """Snapshot rows with their Z-value over ``cols`` (default country, state, city), written
    range-clustered and sorted by it."""
    snap = snapshot_view(spark, folder).select(*TABLE_COLUMNS)
    z = layout.zorder_values(snap, cols or PARTITION_COLUMNS)
    out = storage.new_run_dir(spark, "zorder")
    layout.write_zordered(z, out)
    back = spark.read.schema(_with_field(TABLE_SCHEMA, "z", T.LongType())).parquet(out)
    return back.select("id", "country", "state", "city", "z")


def synthetic_birth_dates(spark: SparkSession, folder: str, as_of: str = AS_OF, seed: int = GENERATE_SEED) -> DataFrame:
    """Each base user with a generated birth date for an age of 20 to 30 on ``as_of``."""
    base = tables.user_base(spark, folder)
    row = F.xxhash64("id", "country", "state", "city")
    return base.select("id", "country", "state", "city", G.synthetic_birth_dates(row, seed, as_of).alias("dob"))


def assign_geography(spark: SparkSession, folder: str, n: int | None = None, seed: int = GENERATE_SEED) -> DataFrame:
    """``n`` generated rows (default: as many as the topic holds) with a place: a uniform
    country, then a uniform city within it."""
    n = n if n is not None else _topic_size(spark, folder)
    rows = spark.range(n).withColumnRenamed("id", "row_number")
    placed = G.assign_geography(rows, tables.geography(spark, folder), seed)
    return placed.select("row_number", "country", "state", "city")


def generate_users(
    spark: SparkSession, folder: str, n: int | None = None, seed: int = GENERATE_SEED, as_of: str = AS_OF
) -> DataFrame:
    """``n`` synthetic users (default: as many as the topic holds) written as JSON Lines, at
    most 10,000 per file, and read back."""
    n = n if n is not None else _topic_size(spark, folder)
    users = G.generate_users(spark, n, tables.geography(spark, folder), seed, as_of)
    out = storage.new_run_dir(spark, "generated")
    jsonl.write_jsonl(users, out)
    from keyflow.schema import RECORD_SCHEMA

    return spark.read.schema(RECORD_SCHEMA).json(out).select(*RECORD_FIELDS)


# ----- reference SQL (DuckDB) over the input tables, used by the tests ----------------------

READ_BY_NAME_SQL = """
SELECT id, firstname, lastname, email, phone, dob, address, city, state, zipcode, country,
       ingestion_time, batch_id, seq FROM user_base
UNION ALL
SELECT id, firstname, lastname, email, phone, dob, address, city, state, zipcode, country,
       ingestion_time, batch_id, seq FROM user_changes
"""

EXPIRE_VERSIONS_SQL = """
WITH changes AS (SELECT DISTINCT * FROM user_changes),
batches AS (
  SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS position FROM (SELECT DISTINCT batch_id FROM changes) b
),
grouped AS (SELECT batch_id, CAST(ceil(position / 2.0) AS BIGINT) AS grp FROM batches),
ends AS (SELECT CAST(position / 2 AS BIGINT) AS grp, batch_id AS after_batch FROM batches WHERE position % 2 = 0),
versions AS (
  SELECT DISTINCT country, state, city, CAST(0 AS BIGINT) AS version FROM user_base
  UNION
  SELECT DISTINCT c.country, c.state, c.city, e.after_batch AS version
  FROM changes c JOIN grouped g USING (batch_id) JOIN ends e USING (grp)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, state, city ORDER BY version DESC) AS rk FROM versions
),
min_kept AS (SELECT country, state, city, min(version) AS m FROM ranked WHERE rk <= 2 GROUP BY ALL)
SELECT 'base' AS kind, country, state, city, version,
       CASE WHEN rk <= 2 THEN 'retained' ELSE 'obsolete' END AS status
FROM ranked
UNION ALL
SELECT 'changes' AS kind, c.country, c.state, c.city, c.batch_id AS version,
       CASE WHEN c.batch_id <= k.m THEN 'obsolete' ELSE 'retained' END AS status
FROM (SELECT DISTINCT country, state, city, batch_id FROM changes) c
LEFT JOIN min_kept k ON c.country = k.country AND c.state = k.state AND c.city = k.city
"""
