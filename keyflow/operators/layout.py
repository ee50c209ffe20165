"""Physical layout of the table: hash buckets, Z-order clustering and column statistics.

These keep reads fast at scale: buckets give each partition a fixed number of files with keys
co-located, Z-order clusters rows so min/max statistics skip files for several columns, and
per-file statistics let readers skip what cannot match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.schema import PARTITION_COLUMNS

# Eight hash buckets per partition.
DEFAULT_BUCKETS = 8
# Bits of each column's rank in the Z-value; ranks above 2**16 - 1 are capped.
ZORDER_BITS = 16


def bucket_of(key: str | Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Stable bucket of a key's exact text: ``pmod(xxhash64(key), buckets)``.

    xxhash64 has a fixed seed, so equal texts land in the same bucket in every partition, run
    and cluster, and texts differing in case may land apart.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(buckets)).cast("int")


def bucket_by_key(df: DataFrame, key: str = "id", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``bucket``; rows are otherwise unchanged."""
    return df.withColumn("bucket", bucket_of(key, buckets))


def write_bucketed(
    df: DataFrame, path: str, key: str = "id", buckets: int = DEFAULT_BUCKETS, partition_by: list[str] | None = None
) -> None:
    """Store each partition's rows grouped into files by bucket.

    Rows are redistributed on (partition, bucket) with ``rebalance``, so every file holds one
    bucket of one partition; adaptive execution splits an oversized bucket of a hot partition
    over several tasks (several files of the same bucket) instead of one task. Rows are sorted
    by key inside, which gives tight min/max statistics on the key. The bucket is the innermost
    folder level, so no file mixes buckets and a filter on it prunes folders.
    """
    parts = partition_by or PARTITION_COLUMNS
    b = bucket_by_key(df, key, buckets)
    (
        b.hint("rebalance", *parts, "bucket")
        .sortWithinPartitions(*parts, "bucket", key)
        .write.mode("overwrite")
        .partitionBy(*parts, "bucket")
        .parquet(path)
    )


def capped_ranks(df: DataFrame, cols: list[str], bits: int = ZORDER_BITS) -> DataFrame:
    """Adds ``_r_<col>``: 0-based dense rank of the value among the column's distinct values,
    ascending in UTF-8 byte order with NULL lowest; ranks above 2**bits - 1 are that number.

    Only the lowest values have ranks of their own, so they alone are ranked: at most 2**bits - 1
    rows, found by a top-k over the distinct values whatever their number. They join back on the
    value, and every other value gets the cap.
    """
    cap = (1 << bits) - 1
    out = df
    for c in cols:
        order = F.col("_v").asc_nulls_first()
        lowest = df.select(F.col(c).alias("_v")).distinct().orderBy(order).limit(cap)
        ranked = lowest.withColumn("_rank", (F.row_number().over(Window.orderBy(order)) - 1).cast("long"))
        out = out.join(ranked, out[c].eqNullSafe(ranked["_v"]), "left")
        out = out.withColumn(f"_r_{c}", F.coalesce("_rank", F.lit(cap).cast("long"))).drop("_v", "_rank")
    return out


def morton(ranks: list[Column], bits: int = ZORDER_BITS) -> Column:
    """Interleave the low ``bits`` of each rank: bit b of rank j goes to bit k*b + (k-1-j).

    The first column is the most significant within each group of k bits. Ranks are capped at
    2**bits - 1.
    """
    k = len(ranks)
    cap = (1 << bits) - 1
    capped = [F.least(r, F.lit(cap)).cast("long") for r in ranks]
    z = F.lit(0).cast("long")
    for b in range(bits):
        for j, r in enumerate(capped):
            bit = F.shiftright(r, b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, k * b + (k - 1 - j)))
    return z


def zorder_values(df: DataFrame, cols: list[str] | None = None, bits: int = ZORDER_BITS) -> DataFrame:
    """Adds ``z``: the Morton value of the columns' dense ranks (at most 3 columns)."""
    cols = cols or PARTITION_COLUMNS
    if not 1 <= len(cols) <= 3:
        raise ValueError("Z-order takes one to three columns")
    ranked = capped_ranks(df, cols, bits)
    z = morton([F.col(f"_r_{c}") for c in cols], bits)
    return ranked.withColumn("z", z).drop(*[f"_r_{c}" for c in cols])


def write_zordered(df: DataFrame, path: str, files: int | None = None, tie_breaker: str = "id") -> None:
    """Write rows range-partitioned and sorted by ``z``, so each file covers a narrow Z-range.

    ``repartitionByRange`` samples (z, ``tie_breaker``) to pick balanced boundaries: rows of one
    hot Z-value (a city holding a large share of all rows has a single Z-value) are split by the
    tie-breaker across tasks instead of landing in one. ``files`` defaults to the session's
    shuffle partitions.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, "z", tie_breaker)
        .sortWithinPartitions("z", tie_breaker)
        .write.mode("overwrite")
        .parquet(path)
    )


def column_stats(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    """Row count, and per column min, max (UTF-8 byte order) and NULL count, grouped by ``by``.

    ``by`` may be the partition columns or ``_metadata.file_path`` for per-file statistics.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [
            F.min(c).alias(f"{c}_min"),
            F.max(c).alias(f"{c}_max"),
            F.count_if(F.col(c).isNull()).alias(f"{c}_nulls"),
        ]
    return df.groupBy(*by).agg(*aggs)
