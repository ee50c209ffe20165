"""The public operator functions, on small rows made up by the test."""

import datetime as dt

from pyspark.sql import functions as F

from keyflow import api
from keyflow.operators import layout
from keyflow.schema import TABLE_SCHEMA
from keyflow.table import KeyedTable

T0 = dt.datetime(2026, 3, 1)


def _row(batch, seq, id_, city, first):
    return (id_, first, "L", "e", "p", "2000-01-01", "addr", city, "S", "00001", "C", T0 + dt.timedelta(seconds=batch), batch, seq)


def test_view_queries(spark, scratch):
    t = KeyedTable(spark, f"{scratch}/t")
    t.write_base(spark.createDataFrame([_row(0, i, f"k{i}", "X" if i % 3 else "Y", f"n{i}") for i in range(30)], TABLE_SCHEMA), 0)
    api.publish_views(t)
    assert api.count_rows(spark, "users_ro") == 30 == api.scan_view(spark, "users").count()
    assert api.preview(spark, "users_rt", 5).count() == 5
    y = api.filter_by_partition(spark, "users_ro", {"country": "C", "state": "S", "city": "Y"}, ["id", "city"])
    assert y.count() == 10 and {r["city"] for r in y.collect()} == {"Y"}
    top = api.latest_in_partition(spark, "users_ro", {"country": "C", "state": "S", "city": "X"}, k=3).collect()
    assert len(top) == 3
    assert api.filter_by_partition_path(spark, "users_ro", "C/S/Y", ["id"], n=100).count() == 10
    assert api.filter_by_partition_path(spark, "users_ro", "country=C/state=S/city=Y", ["id"]).count() == 0
    stats = t.file_stats().collect()
    assert sum(r["rows"] for r in stats) == 30


def test_upsert_with_move_and_round_trip(spark, scratch):
    cur = spark.createDataFrame([_row(0, 0, "a", "X", "a1")], TABLE_SCHEMA)
    ch = spark.createDataFrame([_row(1, 1, "a", "Y", "a2")], TABLE_SCHEMA)
    assert [(r["city"], r["firstname"]) for r in api.upsert_with_move(cur, ch).collect()] == [("Y", "a2")]
    assert sorted(r["city"] for r in api.upsert(cur, ch).collect()) == ["X", "Y"]
    api.write_partitioned(api.upsert(cur, ch), f"{scratch}/p")
    back = api.read_by_name(spark, f"{scratch}/p", TABLE_SCHEMA)
    assert sorted(r["city"] for r in back.collect()) == ["X", "Y"]


def test_running_total_and_paths(spark):
    b = spark.createDataFrame([(1, 5), (3, 2), (2, 1)], "batch_id long, rows long")
    assert [r["total"] for r in api.running_total(b).orderBy("batch_id").collect()] == [5, 6, 8]
    df = spark.createDataFrame([("k", "a", "b", "c")], "id string, country string, state string, city string")
    row = api.with_key_and_path(df, hive_style=True).collect()[0]
    assert row["partition_path"] == "country=a/state=b/city=c" and row["record_key"] == "k"
    assert api.skip_empty_batch(df.limit(0)) and not api.skip_empty_batch(df)


def test_ranks_are_capped(spark):
    df = spark.range(1000).select(F.when(F.col("id") > 0, (F.col("id") % 350).cast("string")).alias("v"))
    values = sorted({str(i % 350) for i in range(1, 1000)})
    for bits in (5, 16):
        got = {r["v"]: r["_r_v"] for r in layout.capped_ranks(df, ["v"], bits).collect()}
        assert got == {None: 0} | {v: min(i, 2**bits - 1) for i, v in enumerate(values, start=1)}
