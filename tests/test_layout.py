"""Layout jobs: buckets, Z-order, Bloom filters, column statistics."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyflow.operators import bloom, layout
from keyflow.plans import exports, upkeep, views


def test_bucket_by_key(spark, odd):
    rows = upkeep.bucket_by_key(spark, odd).collect()
    snap = views.read_snapshot_view(spark, odd)
    assert len(rows) == snap.count()
    by_id = {}
    for r in rows:
        assert 0 <= r["bucket"] <= 7
        assert by_id.setdefault(r["id"], r["bucket"]) == r["bucket"]


def test_no_file_mixes_buckets(spark, odd, scratch):
    layout.write_bucketed(views.snapshot_view(spark, odd).drop("partition_path"), f"{scratch}/buckets")
    files = spark.read.parquet(f"{scratch}/buckets").select(layout.bucket_of("id").alias("b"), F.col("_metadata.file_path").alias("file"))
    assert files.groupBy("file").agg(F.count_distinct("b").alias("n")).where("n > 1").isEmpty()


def test_bucket_spread(spark):
    ids = spark.range(20000).select(F.concat(F.lit("user-"), F.col("id").cast("string")).alias("id"))
    counts = Counter(r["bucket"] for r in layout.bucket_by_key(ids).collect())
    assert len(counts) == 8 and max(counts.values()) <= 0.15 * 20000


def _morton(ranks, bits=16):
    k, z = len(ranks), 0
    for b in range(bits):
        for j, r in enumerate(ranks):
            z |= ((min(r, (1 << bits) - 1) >> b) & 1) << (k * b + (k - 1 - j))
    return z


def test_zorder_layout(spark, odd):
    rows = upkeep.zorder_layout(spark, odd).collect()
    assert len(rows) == views.read_snapshot_view(spark, odd).count()
    ranks = {}
    for c in ("country", "state", "city"):
        vals = sorted({r[c] for r in rows}, key=lambda v: (v is not None, (v or "").encode("utf-8")))
        ranks[c] = {v: i for i, v in enumerate(vals)}
    for r in rows:
        assert r["z"] == _morton([ranks[c][r[c]] for c in ("country", "state", "city")])


def test_morton_caps_ranks(spark):
    df = spark.createDataFrame([(70000, 1)], "a long, b long")
    z = df.select(layout.morton([F.col("a"), F.col("b")]).alias("z")).collect()[0]["z"]
    assert z == _morton([70000, 1])


def test_bloom_filter_has_no_false_negatives(spark):
    present = spark.range(5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("id"),
                                       (F.col("id") % 7).cast("string").alias("part"))
    absent = spark.range(5000, 25000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("id"))
    m, k = bloom.size_filter(5000, 0.005)
    merged = bloom.merge_filters(bloom.build_filters(present, "id", ["part"], m, k))
    hits = {r["id"]: r["might_exist"] for r in bloom.might_contain(present.select("id").unionByName(absent), "id", merged, m, k).collect()}
    assert all(hits[f"k{i}"] for i in range(5000))
    fp = sum(hits[f"k{i}"] for i in range(5000, 25000)) / 20000
    assert fp <= 0.01


def test_bloom_filters_of_small_partitions_stay_small(spark):
    keys = spark.range(300).select(F.col("id").cast("string"), (F.col("id") % 100).alias("part"))
    filters = bloom.build_filters(keys, "id", ["part"], *bloom.size_filter(10_000_000))
    assert filters.count() <= 300  # at most one small block for each key, although the table's filter is long
    assert sum(f.dataType.typeName() == "long" for f in filters.schema) == len(filters.columns)


def test_bloom_key_prefilter(spark, odd):
    got = {r["id"]: r["might_exist"] for r in exports.bloom_key_prefilter(spark, odd).collect()}
    table_ids = {r["id"] for r in views.read_snapshot_view(spark, odd).select("id").collect()}
    probes = {r["id"] for r in exports.probe_ids(spark, odd).collect()}
    assert set(got) == probes
    assert all(got[i] for i in probes & table_ids)
    absent = probes - table_ids
    if absent:
        assert sum(got[i] for i in absent) <= max(1, 0.01 * len(absent))


def test_lookup_keys(spark, odd):
    probes = {r["id"] for r in exports.probe_ids(spark, odd).collect()}
    exp = sorted((tuple(r) for r in views.read_snapshot_view(spark, odd).drop("partition_path").collect() if r["id"] in probes), key=repr)
    got = sorted((tuple(r) for r in exports.lookup_keys(spark, odd).collect()), key=repr)
    assert got == exp


def test_column_stats_per_file(spark, odd):
    snap = views.read_snapshot_view(spark, odd)
    st = layout.column_stats(snap, ["email"], ["country"]).collect()
    assert sum(r["rows"] for r in st) == snap.count()
