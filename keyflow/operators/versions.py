"""Keyed-table semantics over sets of versions: pre-combine, upsert and the compaction schedule.

A version is a stored row; the newest version of an identity has the greatest
(ingestion_time, batch_id, seq). Identity is the key plus the partition columns ("partition
scope") or the key alone ("global scope", where a record that moves leaves its old partition).

``latest`` is ``row_number() = 1`` over the identity window. Catalyst plans it as a
``WindowGroupLimit``: a partial limit runs in every map task before the shuffle, so a hot key
with millions of versions reaches the reducer as one row per map task, never as one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.text import partition_path
from keyflow.schema import PARTITION_COLUMNS, VERSION_ORDER

PARTITION_SCOPE = "partition"
GLOBAL_SCOPE = "global"


def identity_columns(key: str | list[str] = "id", scope: str = PARTITION_SCOPE, partition_by=None) -> list[str]:
    keys = [key] if isinstance(key, str) else list(key)
    if scope == PARTITION_SCOPE:
        return keys + list(partition_by or PARTITION_COLUMNS)
    if scope == GLOBAL_SCOPE:
        return keys
    raise ValueError(f"scope must be {PARTITION_SCOPE!r} or {GLOBAL_SCOPE!r}, not {scope!r}")


def latest_per_key(df: DataFrame, identity: list[str], order_by: list[str] | None = None) -> DataFrame:
    """Keep the newest version of each identity, whole row as it is (NULL fields included).

    Ties on every ordering column are whole-row repeats, so which copy wins does not matter.
    Applying it twice changes nothing.
    """
    order = [F.col(c).desc_nulls_last() for c in (order_by or VERSION_ORDER)]
    w = Window.partitionBy(*identity).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert(
    current: DataFrame,
    changes: DataFrame,
    key: str | list[str] = "id",
    scope: str = PARTITION_SCOPE,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Insert new identities and replace existing ones whole by their newest version.

    With partition scope, a key seen in a second partition gets a second row and its old row
    stays; with global scope the key alone is the identity, so the old partition loses it.
    Replaying the same changes, or applying them in several steps in batch order, gives the
    same result, because every row keeps its ordering columns.

    Both inputs are scanned once and meet in one shuffle on the identity, after each map task has
    kept only its newest version per identity. A filter on the identity's columns written on top
    reaches both scans.
    """
    return latest_per_key(current.unionByName(changes), identity_columns(key, scope, partition_by))


def with_partition_path(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return df.withColumn("partition_path", partition_path(cols))


def batch_positions(changes: DataFrame) -> DataFrame:
    """Non-empty batches numbered 1, 2, ... in batch_id order: (batch_id, position).

    Batches are few (one per micro-batch, not per row), so the un-partitioned window here runs
    over a relation whose size is the batch count.
    """
    w = Window.orderBy("batch_id")
    return changes.select("batch_id").distinct().withColumn("position", F.row_number().over(w).cast("long"))


def compaction_groups(changes: DataFrame, every: int = 2) -> DataFrame:
    """Each non-empty batch with the compaction that folds it into the base.

    Compaction follows every ``every``-th non-empty batch. Returns (batch_id, position, group,
    after_batch): ``after_batch`` is the batch that the batch's compaction follows, NULL for a
    trailing batch that is still pending.
    """
    pos = batch_positions(changes).withColumn("group", F.ceil(F.col("position") / F.lit(every)).cast("long"))
    ends = pos.where(F.col("position") % every == 0).select("group", F.col("batch_id").alias("after_batch"))
    # One row per compaction: a small relation, joined on an equality key.
    return pos.join(ends, "group", "left")


def last_compacted_batch(spark_changes: DataFrame, every: int = 2) -> int:
    """batch_id of the last scheduled compaction, 0 if none has run (only the base is compacted).

    The schedule is metadata, one value per table, so it comes back to the driver as a scalar
    and filters the scans as a literal (which lets it prune batch folders).
    """
    pos = batch_positions(spark_changes)
    row = (
        pos.where(F.col("position") % every == 0)
        .agg(F.max("batch_id").alias("last"))
        .collect()[0]
    )
    return int(row["last"]) if row["last"] is not None else 0


def read_optimized(base: DataFrame, changes: DataFrame, last_compacted: int, scope: str = PARTITION_SCOPE) -> DataFrame:
    """The state at the last compaction: the base plus every batch up to ``last_compacted``."""
    return upsert(base, changes.where(F.col("batch_id") <= F.lit(last_compacted)), scope=scope)


def snapshot(base: DataFrame, changes: DataFrame, scope: str = PARTITION_SCOPE) -> DataFrame:
    """The current state: the base merged with every change batch."""
    return upsert(base, changes, scope=scope)
