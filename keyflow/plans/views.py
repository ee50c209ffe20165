"""Jobs over the keyed table's stored versions: ``user_base`` (state through batch 0) and
``user_changes`` (accepted rows of later micro-batches).

The views are declared once and composed: the snapshot merges every batch, the read-optimised
view only the batches up to the last compaction (after every second non-empty batch). Each is
one shuffle on the identity, with the partial ``WindowGroupLimit`` combining a hot key's
versions map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.text import partition_path
from keyflow.operators import versions as V
from keyflow.schema import PARTITION_COLUMNS, TABLE_COLUMNS, VERSION_ORDER
from keyflow.sources import tables

# Compaction follows every second non-empty batch.
COMPACT_EVERY = 2
APPROX_LG_K = 14


def _versions(spark: SparkSession, folder: str):
    base = tables.user_base(spark, folder)
    changes = tables.distinct_changes(spark, folder)
    return base, changes


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-combine the change rows: the newest version of each (id, country, state, city)."""
    return V.latest_per_key(tables.distinct_changes(spark, folder), V.identity_columns()).select(*TABLE_COLUMNS)


def snapshot_view(spark: SparkSession, folder: str) -> DataFrame:
    base, changes = _versions(spark, folder)
    return V.with_partition_path(V.snapshot(base, changes)).select(*TABLE_COLUMNS, "partition_path")


def read_optimized_state(spark: SparkSession, folder: str) -> DataFrame:
    """The state at the last compaction, computed from the versions; later batches are left out."""
    base, changes = _versions(spark, folder)
    state = V.read_optimized(base, changes, V.last_compacted_batch(changes, COMPACT_EVERY))
    return V.with_partition_path(state).select(*TABLE_COLUMNS, "partition_path")


def read_snapshot_view(spark: SparkSession, folder: str) -> DataFrame:
    """Current state: base merged with every change batch, one row per identity.

    Registered for SQL as ``users_rt`` and its alias ``users``; a partition filter written on
    the view is pushed through the merge into both scans.
    """
    view = snapshot_view(spark, folder)
    view.createOrReplaceTempView("users_rt")
    view.createOrReplaceTempView("users")
    return view


def count_views(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the snapshot (``users_rt``) and read-optimised (``users_ro``) views."""
    rt = snapshot_view(spark, folder).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("users_rt").alias("view"), "rows")
    ro = read_optimized_state(spark, folder).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("users_ro").alias("view"), "rows"
    )
    return rt.unionByName(ro)


def pending_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Identities whose snapshot row is not yet in the read-optimised view: insert or update."""
    ident = V.identity_columns()
    rt = snapshot_view(spark, folder).drop("partition_path")
    ro = read_optimized_state(spark, folder).drop("partition_path")
    differs = rt.join(ro.select(*ident, F.lit(True).alias("in_ro"), F.struct(*TABLE_COLUMNS).alias("ro_row")), ident, "left")
    changed = differs.where(
        F.col("in_ro").isNull() | ~F.struct(*[F.col(c) for c in TABLE_COLUMNS]).eqNullSafe(F.col("ro_row"))
    )
    return changed.select(
        *ident, F.when(F.col("in_ro").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change")
    ).select("id", "country", "state", "city", "change")


def table_state_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Size of both views after each applied batch, and whether compaction followed it.

    Computed without replaying: an identity exists from the first batch that holds it (the
    base counts as batch 0), so the snapshot size after batch b is a running sum of first
    appearances, and the read-optimised size after b is the snapshot size at the last
    compaction at or before b (the base itself is compacted).
    """
    base, changes = _versions(spark, folder)
    ident = V.identity_columns()
    groups = V.compaction_groups(changes, COMPACT_EVERY).select("batch_id", "position")
    positions = groups.unionByName(
        spark.range(1).select(F.lit(0).cast("long").alias("batch_id"), F.lit(0).cast("long").alias("position"))
    )
    firsts = (
        base.select(*ident, F.lit(0).cast("long").alias("batch_id"))
        .unionByName(changes.select(*ident, "batch_id"))
        .groupBy(*ident)
        .agg(F.min("batch_id").alias("first_batch"))
    )
    new_per_batch = firsts.groupBy(F.col("first_batch").alias("batch_id")).agg(F.count(F.lit(1)).alias("new"))
    per_batch = positions.join(new_per_batch, "batch_id", "left").fillna(0, ["new"])
    # One row per micro-batch: an un-partitioned window over this relation is small.
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    running = per_batch.withColumn("snapshot_rows", F.sum("new").over(w).cast("long"))
    compacted = F.col("position") % COMPACT_EVERY == 0
    ro_at = F.last(F.when(compacted, F.col("snapshot_rows")), ignorenulls=True).over(w)
    return running.select(
        "batch_id",
        "position",
        "snapshot_rows",
        ro_at.cast("long").alias("ro_rows"),
        (compacted & (F.col("position") > 0)).alias("compacted"),
    ).where(F.col("position") > 0).drop("position")


def compaction_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Each scheduled compaction: the batch it follows, and the batches, partitions and rows it folds."""
    changes = tables.distinct_changes(spark, folder)
    groups = V.compaction_groups(changes, COMPACT_EVERY).where(F.col("after_batch").isNotNull())
    rows = changes.join(groups.select("batch_id", "after_batch"), "batch_id")
    per = rows.groupBy("after_batch").agg(
        F.countDistinct(*PARTITION_COLUMNS).alias("partitions"), F.count(F.lit(1)).alias("rows")
    )
    nb = groups.groupBy("after_batch").agg(F.count(F.lit(1)).alias("batches"))
    return nb.join(per, "after_batch").select("after_batch", "batches", "partitions", "rows")


def batch_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: distinct rows, partitions touched and the running total of rows."""
    changes = tables.distinct_changes(spark, folder)
    per = changes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(*PARTITION_COLUMNS).alias("partitions")
    )
    # One row per batch; the running total is a small un-partitioned window.
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("total", F.sum("rows").over(w).cast("long"))


def approx_partitions_touched(spark: SparkSession, folder: str, lg_k: int = APPROX_LG_K) -> DataFrame:
    """Estimated distinct partitions per batch, from mergeable HLL sketches, capped by the row count."""
    changes = tables.user_changes(spark, folder)
    key = partition_path()
    per = changes.groupBy("batch_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("est"), F.count(F.lit(1)).alias("n")
    )
    return per.select("batch_id", F.least("est", "n").cast("long").alias("approx_partitions"))


def keys_in_several_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Ids the partition-scoped snapshot holds in two or more partitions, with their newest path."""
    snap = snapshot_view(spark, folder)
    newest = F.max_by(F.col("partition_path"), F.struct(*[F.col(c) for c in VERSION_ORDER]))
    per = snap.groupBy("id").agg(F.count(F.lit(1)).alias("partitions"), newest.alias("newest_path"))
    return per.where(F.col("partitions") >= 2)


def partition_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Every version that moved its record to another partition, with from and to paths.

    Versions of one id are compared with their predecessor. A hot id may hold a large share
    of all versions, so the id is not one window: versions are grouped by (id, ingestion_time,
    batch_id) — one micro-batch of one id — and ``lag`` runs inside each group in parallel. The
    first version of a group takes its predecessor from the previous group's last version,
    found by a window over per-group summaries (one row per id and batch).
    """
    base, changes = _versions(spark, folder)
    v = base.unionByName(changes).withColumn("path", partition_path())
    moves = previous_version_path(v)
    moved = moves.where(F.col("from_path").isNotNull() & (F.col("from_path") != F.col("path")))
    return moved.select("id", "seq", "batch_id", "from_path", F.col("path").alias("to_path"))


def previous_version_path(v: DataFrame, key: str = "id") -> DataFrame:
    """Adds ``from_path``: the ``path`` of the same key's previous version (NULL for the first)."""
    grp = [key, "ingestion_time", "batch_id"]
    w_in = Window.partitionBy(*grp).orderBy("seq")
    local = v.withColumn("from_path", F.lag("path").over(w_in))
    summary = v.groupBy(*grp).agg(F.max_by("path", "seq").alias("last_path"))
    w_g = Window.partitionBy(key).orderBy("ingestion_time", "batch_id")
    carried = summary.withColumn("prev_group_path", F.lag("last_path").over(w_g)).drop("last_path")
    joined = local.join(carried, grp, "left")
    return joined.withColumn("from_path", F.coalesce(F.col("from_path"), F.col("prev_group_path"))).drop(
        "prev_group_path"
    )


def partition_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows per partition and each partition's share of the table."""
    per = snapshot_view(spark, folder).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per.withColumn("share", F.col("rows") / total)


def partition_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, and min, max and NULL count of firstname and email, per snapshot partition."""
    snap = snapshot_view(spark, folder)
    from keyflow.operators.layout import column_stats

    return column_stats(snap, ["firstname", "email"], PARTITION_COLUMNS)


def latest_in_largest_partition(view: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recently ingested rows of the partition with the most rows.

    Ties on size go to the smallest path; ties on time to the smaller id. The target is found by
    one aggregation and a top-1, then applied as a literal filter so it prunes the scan.
    """
    target = largest_partition(view)
    rows = view.where(_eq_partition(target))
    return (
        rows.orderBy(F.col("ingestion_time").desc(), F.col("id").asc())
        .limit(k)
        .select("firstname", "email", "state", "city", "ingestion_time")
    )


def largest_partition(view: DataFrame) -> dict:
    """(country, state, city) with the most rows; ties go to the smallest partition path."""
    counts = view.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    row = counts.orderBy(F.col("n").desc(), partition_path().asc()).limit(1).collect()
    if not row:
        return {}
    return {c: row[0][c] for c in PARTITION_COLUMNS}


def _eq_partition(target: dict, cols: list[str] | None = None):
    cols = cols or PARTITION_COLUMNS
    if not target:
        return F.lit(False)
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) == F.lit(target[c]))
    return cond


def latest_users_in_city(spark: SparkSession, folder: str) -> DataFrame:
    """Five most recently ingested users of the largest city of the read-optimised view."""
    return latest_in_largest_partition(read_optimized_state(spark, folder))


def encode_user_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each base record as UTF-8 JSON text keeping NULL fields, ready to publish."""
    from keyflow.functions.records import encode_record

    base = tables.user_base(spark, folder)
    return base.select("id", "country", "state", "city", encode_record().alias("json"))


# ----- reference SQL (DuckDB) over the input tables, used by the tests ----------------------

# Every stored version: the base plus the change rows without whole-row repeats.
_VERSIONS_SQL = """
versions AS (
  SELECT * FROM user_base
  UNION ALL
  SELECT DISTINCT * FROM user_changes
)"""

# Batch numbering and the last scheduled compaction (0 when none has run).
_SCHEDULE_SQL = """
batches AS (
  SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS position
  FROM (SELECT DISTINCT batch_id FROM user_changes) b
),
last_compaction AS (
  SELECT coalesce(max(batch_id) FILTER (WHERE position % 2 = 0), 0) AS l FROM batches
)"""

SNAPSHOT_SQL = f"""
WITH {_VERSIONS_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, country, state, city
                               ORDER BY ingestion_time DESC, batch_id DESC, seq DESC) AS rn
  FROM versions
)
SELECT id, firstname, lastname, email, phone, dob, address, city, state, zipcode, country,
       ingestion_time, batch_id, seq, country || '/' || state || '/' || city AS partition_path
FROM ranked WHERE rn = 1
"""

UPSERT_PARTITION_SCOPE_SQL = f"""
SELECT * EXCLUDE (partition_path) FROM ({SNAPSHOT_SQL}) s
"""

UPSERT_GLOBAL_SCOPE_SQL = f"""
WITH {_VERSIONS_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_time DESC, batch_id DESC, seq DESC) AS rn
  FROM versions
)
SELECT id, firstname, lastname, email, phone, dob, address, city, state, zipcode, country,
       ingestion_time, batch_id, seq
FROM ranked WHERE rn = 1
"""

READ_OPTIMIZED_SQL = f"""
WITH {_VERSIONS_SQL}, {_SCHEDULE_SQL},
ranked AS (
  SELECT v.*, row_number() OVER (PARTITION BY id, country, state, city
                                 ORDER BY ingestion_time DESC, batch_id DESC, seq DESC) AS rn
  FROM versions v, last_compaction c
  WHERE v.batch_id <= c.l
)
SELECT id, firstname, lastname, email, phone, dob, address, city, state, zipcode, country,
       ingestion_time, batch_id, seq, country || '/' || state || '/' || city AS partition_path
FROM ranked WHERE rn = 1
"""

READ_OPTIMIZED_GLOBAL_SQL = f"""
WITH {_VERSIONS_SQL}, {_SCHEDULE_SQL},
ranked AS (
  SELECT v.*, row_number() OVER (PARTITION BY id ORDER BY ingestion_time DESC, batch_id DESC, seq DESC) AS rn
  FROM versions v, last_compaction c
  WHERE v.batch_id <= c.l
)
SELECT id, firstname, lastname, email, phone, dob, address, city, state, zipcode, country,
       ingestion_time, batch_id, seq
FROM ranked WHERE rn = 1
"""

LATEST_PER_KEY_SQL = """
WITH v AS (SELECT DISTINCT * FROM user_changes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, country, state, city
                               ORDER BY ingestion_time DESC, batch_id DESC, seq DESC) AS rn
  FROM v
)
SELECT id, firstname, lastname, email, phone, dob, address, city, state, zipcode, country,
       ingestion_time, batch_id, seq
FROM ranked WHERE rn = 1
"""

COUNT_VIEWS_SQL = f"""
SELECT 'users_rt' AS view, CAST(count(*) AS BIGINT) AS rows FROM ({SNAPSHOT_SQL}) rt
UNION ALL
SELECT 'users_ro' AS view, CAST(count(*) AS BIGINT) AS rows FROM ({READ_OPTIMIZED_SQL}) ro
"""

BATCH_INGEST_REPORT_SQL = """
WITH per AS (
  SELECT batch_id, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(DISTINCT (country, state, city)) AS BIGINT) AS partitions
  FROM (SELECT DISTINCT * FROM user_changes) c
  GROUP BY batch_id
)
SELECT batch_id, rows, partitions, CAST(sum(rows) OVER (ORDER BY batch_id) AS BIGINT) AS total FROM per
"""

COMPACTION_SCHEDULE_SQL = f"""
WITH {_SCHEDULE_SQL},
grouped AS (
  SELECT batch_id, CAST(ceil(position / 2.0) AS BIGINT) AS grp FROM batches
),
ends AS (
  SELECT CAST(position / 2 AS BIGINT) AS grp, batch_id AS after_batch FROM batches WHERE position % 2 = 0
),
rows AS (
  SELECT DISTINCT c.*, e.after_batch
  FROM user_changes c JOIN grouped g USING (batch_id) JOIN ends e USING (grp)
)
SELECT after_batch,
       CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
       CAST(count(DISTINCT (country, state, city)) AS BIGINT) AS partitions,
       CAST(count(*) AS BIGINT) AS rows
FROM rows GROUP BY after_batch
"""

PARTITION_ROW_COUNTS_SQL = f"""
WITH s AS ({SNAPSHOT_SQL}),
per AS (SELECT country, state, city, CAST(count(*) AS BIGINT) AS rows FROM s GROUP BY country, state, city)
SELECT country, state, city, rows, rows / sum(rows) OVER () AS share FROM per
"""

PARTITION_COLUMN_STATS_SQL = f"""
WITH s AS ({SNAPSHOT_SQL})
SELECT country, state, city, CAST(count(*) AS BIGINT) AS rows,
       min(firstname) AS firstname_min, max(firstname) AS firstname_max,
       CAST(count(*) FILTER (WHERE firstname IS NULL) AS BIGINT) AS firstname_nulls,
       min(email) AS email_min, max(email) AS email_max,
       CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS email_nulls
FROM s GROUP BY country, state, city
"""

KEYS_IN_SEVERAL_PARTITIONS_SQL = f"""
WITH s AS ({SNAPSHOT_SQL})
SELECT id, CAST(count(*) AS BIGINT) AS partitions,
       arg_max(partition_path, (ingestion_time, batch_id, seq)) AS newest_path
FROM s GROUP BY id HAVING count(*) >= 2
"""

PARTITION_MOVES_SQL = f"""
WITH {_VERSIONS_SQL},
p AS (
  SELECT id, seq, batch_id, country || '/' || state || '/' || city AS path,
         lag(country || '/' || state || '/' || city) OVER (PARTITION BY id ORDER BY ingestion_time, batch_id, seq) AS from_path
  FROM versions
)
SELECT id, seq, batch_id, from_path, path AS to_path FROM p WHERE from_path IS NOT NULL AND from_path <> path
"""

PENDING_CHANGES_SQL = f"""
WITH rt AS ({SNAPSHOT_SQL}), ro AS ({READ_OPTIMIZED_SQL})
SELECT rt.id, rt.country, rt.state, rt.city,
       CASE WHEN ro.id IS NULL THEN 'insert' ELSE 'update' END AS change
FROM rt LEFT JOIN ro ON rt.id = ro.id AND rt.country = ro.country AND rt.state = ro.state AND rt.city = ro.city
WHERE ro.id IS NULL
   OR rt.ingestion_time IS DISTINCT FROM ro.ingestion_time OR rt.batch_id IS DISTINCT FROM ro.batch_id
   OR rt.seq IS DISTINCT FROM ro.seq OR rt.firstname IS DISTINCT FROM ro.firstname
   OR rt.lastname IS DISTINCT FROM ro.lastname OR rt.email IS DISTINCT FROM ro.email
   OR rt.phone IS DISTINCT FROM ro.phone OR rt.dob IS DISTINCT FROM ro.dob
   OR rt.address IS DISTINCT FROM ro.address OR rt.zipcode IS DISTINCT FROM ro.zipcode
"""

LATEST_USERS_IN_CITY_SQL = f"""
WITH ro AS ({READ_OPTIMIZED_SQL}),
target AS (
  SELECT country, state, city FROM ro GROUP BY country, state, city, partition_path
  ORDER BY count(*) DESC, partition_path ASC LIMIT 1
)
SELECT ro.firstname, ro.email, ro.state, ro.city, ro.ingestion_time
FROM ro JOIN target t ON ro.country = t.country AND ro.state = t.state AND ro.city = t.city
ORDER BY ro.ingestion_time DESC, ro.id ASC LIMIT 5
"""

TABLE_STATE_PER_BATCH_SQL = f"""
WITH {_VERSIONS_SQL}, {_SCHEDULE_SQL},
firsts AS (SELECT id, country, state, city, min(batch_id) AS first_batch FROM versions GROUP BY ALL),
base_n AS (SELECT count(*) AS n FROM firsts WHERE first_batch = 0),
per AS (
  SELECT b.batch_id, b.position, count(f.id) AS new
  FROM batches b LEFT JOIN firsts f ON f.first_batch = b.batch_id GROUP BY b.batch_id, b.position
),
run AS (
  SELECT batch_id, position, (SELECT n FROM base_n) + sum(new) OVER (ORDER BY position) AS snapshot_rows FROM per
)
SELECT r.batch_id, CAST(r.snapshot_rows AS BIGINT) AS snapshot_rows,
       CAST(coalesce((SELECT max_by(r2.snapshot_rows, r2.position) FROM run r2
                      WHERE r2.position <= r.position AND r2.position % 2 = 0), (SELECT n FROM base_n)) AS BIGINT) AS ro_rows,
       r.position % 2 = 0 AS compacted
FROM run r
"""


def versions_per_key_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many ids have 1, 2, 3, ... stored versions (base plus distinct change rows).

    Exposes update skew before it reaches the merge: a long tail means a few keys dominate the
    change log. Counting per id is a partial-then-final aggregate, so a hot id combines map-side.
    """
    base, changes = _versions(spark, folder)
    per_id = base.select("id").unionByName(changes.select("id")).groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return per_id.groupBy("versions").agg(F.count(F.lit(1)).alias("ids"))


VERSIONS_PER_KEY_HISTOGRAM_SQL = f"""
WITH {_VERSIONS_SQL},
per_id AS (SELECT id, count(*) AS versions FROM versions GROUP BY id)
SELECT CAST(versions AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS ids FROM per_id GROUP BY versions
"""


def table_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each row version that was current after its own batch, and the batch that replaced it.

    Rows with ``batch_id`` up to b whose ``to_batch`` is NULL or above b are the snapshot after batch
    b; those with ``batch_id`` above b are all that changed since. Each batch's versions of an identity
    are reduced to the newest before the shuffle, so the windows see one row per identity and batch.
    """
    base, changes = _versions(spark, folder)
    identity = V.identity_columns()
    newest = V.latest_per_key(base.unionByName(changes), [*identity, "batch_id"])
    in_order = Window.partitionBy(*identity).orderBy("batch_id")
    version = F.struct(*VERSION_ORDER)
    current = newest.withColumn("_newest", F.max(version).over(in_order)).where(version == F.col("_newest"))
    return current.select(
        *TABLE_COLUMNS,
        F.lead("batch_id").over(in_order).alias("to_batch"),
        F.when(F.row_number().over(in_order) == 1, "insert").otherwise("update").alias("change"),
    )


TABLE_HISTORY_SQL = f"""
WITH {_VERSIONS_SQL},
current_once AS (
  SELECT * FROM versions v WHERE NOT EXISTS (
    SELECT 1 FROM versions o
    WHERE o.id = v.id AND o.country = v.country AND o.state = v.state AND o.city = v.city AND o.batch_id <= v.batch_id
      AND (o.ingestion_time, o.batch_id, o.seq) > (v.ingestion_time, v.batch_id, v.seq))
)
SELECT id, firstname, lastname, email, phone, dob, address, city, state, zipcode, country, ingestion_time, batch_id, seq,
       (SELECT min(n.batch_id) FROM current_once n WHERE n.id = c.id AND n.country = c.country AND n.state = c.state
        AND n.city = c.city AND n.batch_id > c.batch_id) AS to_batch,
       CASE WHEN EXISTS (SELECT 1 FROM current_once p WHERE p.id = c.id AND p.country = c.country AND p.state = c.state
        AND p.city = c.city AND p.batch_id < c.batch_id) THEN 'update' ELSE 'insert' END AS change
FROM current_once c
"""
