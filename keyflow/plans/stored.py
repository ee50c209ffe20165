"""Jobs that run against the keyed table as stored on disk, loaded from ``user_base`` (version 0)
and ``user_changes`` (committed batches), with the compaction schedule applied.

The loaded table lives in the session's shared work folder, keyed by a fingerprint of the input
files, and is built once: later jobs over the same inputs reuse it. A build that did not finish
has no ``_SUCCESS`` marker and is rebuilt.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow import storage
from keyflow.operators import versions as V
from keyflow.plans.views import COMPACT_EVERY, READ_OPTIMIZED_SQL, SNAPSHOT_SQL, largest_partition
from keyflow.schema import PARTITION_COLUMNS, TABLE_COLUMNS
from keyflow.sources import tables
from keyflow.table import LAYOUT_VERSION, KeyedTable

_BUILT = "_BUILT"
_log = logging.getLogger(__name__)


def load_table(
    spark: SparkSession, root: str, folder: str, scope: str = V.PARTITION_SCOPE, stats_columns: list[str] | None = None
) -> KeyedTable:
    """Load the stored history into a table at ``root`` as it stands after its last scheduled
    compaction (after every second non-empty batch).

    Folding every batch up to the last scheduled compaction at once gives the same
    read-optimised rows as compacting every second batch in turn; later batches stay pending.
    """
    table = KeyedTable(spark, root, scope=scope, compact_every=COMPACT_EVERY, stats_columns=list(stats_columns or []))
    base = tables.user_base(spark, folder)
    changes = tables.distinct_changes(spark, folder)
    last = V.last_compacted_batch(changes, COMPACT_EVERY)
    table.import_history(base, changes, compacted_through=last)
    return table


def stored_table(spark: SparkSession, folder: str, scope: str = V.PARTITION_SCOPE) -> KeyedTable:
    """The loaded table for the inputs in ``folder``, built on first use.

    Each build goes to a fresh sub-folder; a marker naming it is written only after the build
    completes, so an interrupted build is never used and the next call builds again.
    """
    fp = storage.input_fingerprint(
        spark, [tables.table_path(folder, "user_base"), tables.table_path(folder, "user_changes")]
    )
    home = f"{storage.work_dir(spark)}/keyflow/tables/users-v{LAYOUT_VERSION}-{scope}-{fp}"
    built = storage.read_text(spark, f"{home}/{_BUILT}")
    if built:
        return KeyedTable(spark, f"{home}/{built.strip()}", scope=scope, compact_every=COMPACT_EVERY)
    name = f"v-{uuid.uuid4().hex[:8]}"
    table = load_table(spark, f"{home}/{name}", folder, scope, stats_columns=["firstname", "email"])
    storage.write_text(spark, f"{home}/{_BUILT}", name)
    return table


def _target_filter(target: dict, cols: list[str]):
    cond = F.lit(bool(target))
    for c in cols:
        cond = cond & (F.col(c) == F.lit(target.get(c)))
    return cond


def _ro(table: KeyedTable) -> DataFrame:
    return table.with_path(table.read_optimized())


def filter_by_partition(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Up to ``n`` users of the largest city of ``users_ro``: id, firstname, city.

    The target comes from one aggregation; the filter is then a literal equality on all three
    partition columns, so the scan reads only that partition's folder (``PartitionFilters``).
    """
    table = stored_table(spark, folder)
    target = largest_partition(_ro(table))
    return _ro(table).where(_target_filter(target, PARTITION_COLUMNS)).select("id", "firstname", "city").limit(n)


def filter_city_contacts(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Up to ``n`` users of the largest city: firstname, email, state, city."""
    table = stored_table(spark, folder)
    target = largest_partition(_ro(table))
    return (
        _ro(table)
        .where(_target_filter(target, PARTITION_COLUMNS))
        .select("firstname", "email", "state", "city")
        .limit(n)
    )


def filter_by_partition_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Every user of the largest city's country and state, filtered on two partition levels.

    The same filter on ``users`` (the snapshot alias) is planned too, and its physical plan,
    with the filter applied to partitions, is logged at INFO level.
    """
    table = stored_table(spark, folder)
    target = largest_partition(_ro(table))
    _log.info("plan of the two-level filter on users:\n%s", _users_prefix_plan(spark, table, target))
    return _ro(table).where(_target_filter(target, ["country", "state"])).select("id", "firstname", "city")


def _users_prefix_plan(spark: SparkSession, table: KeyedTable, target: dict) -> str:
    table.publish_views()
    q = spark.table("users").where(_target_filter(target, ["country", "state"]))
    return q._jdf.queryExecution().executedPlan().toString()


def explain_partition_prefix(spark: SparkSession, folder: str) -> str:
    """The formatted plan of the two-level filter on ``users`` (the snapshot alias)."""
    table = stored_table(spark, folder)
    return _users_prefix_plan(spark, table, largest_partition(_ro(table)))


def filter_by_partition_path(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The largest city filtered on ``partition_path``, once bare and once folder-style.

    Paths are stored bare, so the folder-style literal matches nothing. ``partition_path`` is
    derived with ``concat_ws`` in the view, never stored, so the equality still prunes.
    """
    table = stored_table(spark, folder)
    ro = _ro(table)
    target = largest_partition(ro)
    cols = ["firstname", "email", "state", "city"]
    if not target:
        return ro.limit(0).select(F.lit("bare").alias("literal"), *cols)
    bare = "/".join(target[c] for c in PARTITION_COLUMNS)
    hive = "/".join(f"{c}={target[c]}" for c in PARTITION_COLUMNS)
    a = ro.where(F.col("partition_path") == F.lit(bare)).select(F.lit("bare").alias("literal"), *cols).limit(n)
    b = ro.where(F.col("partition_path") == F.lit(hive)).select(F.lit("hive").alias("literal"), *cols).limit(n)
    return a.unionByName(b)


def filter_snapshot_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot row of the largest snapshot city; pending changes are merged only for it."""
    table = stored_table(spark, folder)
    snap = table.with_path(table.read_snapshot())
    target = largest_partition(snap)
    out = snap.where(_target_filter(target, PARTITION_COLUMNS))
    return out.select(
        "id", "firstname", "lastname", "email", "phone", "dob", "address", "zipcode", "ingestion_time", "batch_id", "seq"
    )


def read_optimized_view(spark: SparkSession, folder: str) -> DataFrame:
    """State at the last compaction: a scan of base files with no merge, registered as ``users_ro``.

    Batches after the last compaction are pending and invisible.
    """
    view = _ro(stored_table(spark, folder)).select(*TABLE_COLUMNS, "partition_path")
    view.createOrReplaceTempView("users_ro")
    return view


def read_optimized_global_scope(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete base version of a table whose key is unique across partitions."""
    return stored_table(spark, folder, V.GLOBAL_SCOPE).read_optimized()


def find_users_by_email(spark: SparkSession, folder: str, email: str | None = None) -> DataFrame:
    """Current users with exactly this email address, by default the most frequent one.

    The smallest and greatest email stored for each base file tell which files to leave closed.
    """
    table = stored_table(spark, folder)
    if email is None:
        counts = table.read_snapshot().where("email IS NOT NULL").groupBy("email").count()
        top = counts.orderBy(F.desc("count"), "email").first()
        email = top.email if top else ""
    return table.find("email", email)


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the read-optimised view."""
    table = stored_table(spark, folder)
    return _ro(table).limit(n).select(*TABLE_COLUMNS, "partition_path")


def register_shared_tables(spark: SparkSession, folder: str, database: str = "default") -> DataFrame:
    """Register the table's views in the shared catalog and count, as another session that has
    registered nothing, the rows of each name by partition.

    The views are SQL text over the table's folders, so later batches show in every session.
    """
    stored_table(spark, folder).publish_views(database=database)
    other = spark.newSession()
    counts = [
        other.table(f"{database}.{name}").groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("rows")).select(F.lit(name).alias("name"), *PARTITION_COLUMNS, "rows")
        for name in ("users", "users_rt", "users_ro")
    ]
    return counts[0].unionAll(counts[1]).unionAll(counts[2])


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register ``users``, ``users_rt`` and ``users_ro`` and count a full scan of each."""
    table = stored_table(spark, folder)
    table.publish_views()
    names = [r["tableName"] for r in spark.sql("SHOW TABLES").collect() if r["isTemporary"]]
    parts = []
    for name in ("users", "users_rt", "users_ro"):
        if name in names:
            parts.append(spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----- reference SQL (DuckDB) over the input tables, used by the tests ----------------------

FILTER_SNAPSHOT_BY_PARTITION_SQL = f"""
WITH s AS ({SNAPSHOT_SQL}),
target AS (
  SELECT country, state, city FROM s GROUP BY country, state, city, partition_path
  ORDER BY count(*) DESC, partition_path ASC LIMIT 1
)
SELECT s.id, s.firstname, s.lastname, s.email, s.phone, s.dob, s.address, s.zipcode,
       s.ingestion_time, s.batch_id, s.seq
FROM s JOIN target t ON s.country = t.country AND s.state = t.state AND s.city = t.city
"""

FILTER_BY_PARTITION_PREFIX_SQL = f"""
WITH ro AS ({READ_OPTIMIZED_SQL}),
target AS (
  SELECT country, state FROM ro GROUP BY country, state, city, partition_path
  ORDER BY count(*) DESC, partition_path ASC LIMIT 1
)
SELECT ro.id, ro.firstname, ro.city
FROM ro JOIN target t ON ro.country = t.country AND ro.state = t.state
"""


def table_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file statistics of the read-optimised files: partition, file, rows, and min, max and
    NULL count of firstname and email — the index a reader uses to skip whole files."""
    table = stored_table(spark, folder)
    return table.file_stats(["firstname", "email"])
