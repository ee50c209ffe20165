"""Streaming ingest over an offline topic folder built by the test.

The messages are made up for the test: records, a duplicate copy, bad JSON, a missing key,
a partition move and a later update.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from keyflow import storage
from keyflow.schema import MESSAGE_SCHEMA, TABLE_SCHEMA
from keyflow.sources import topic
from keyflow.streaming import ingest
from keyflow.table import KeyedTable

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _rec(id_, city, first):
    return json.dumps({"id": id_, "firstname": first, "lastname": "L", "email": "e", "phone": "p", "dob": "2000-01-01",
                       "address": "a\nb", "city": city, "state": "S t", "zipcode": "007", "country": "C"}).encode()


SEGMENTS = [
    [(0, _rec("a", "X", "a1")), (1, _rec("b", "X", "b1")), (2, b"{not json"), (1, _rec("b", "X", "b1"))],
    [(3, _rec("a", "X", "a2")), (4, b'{"firstname":"nokey"}')],
    [],
    [(5, _rec("a", "Y", "a3")), (6, None)],
    [(7, _rec("b", "X", "b2"))],
]


def _stage(spark, scratch, segments=SEGMENTS):
    from keyflow import storage

    folder = f"{scratch}/topic"
    fs, _ = None, None
    paths = []
    for i, seg in enumerate(segments):
        rows = [(None, v, "t", 0, off, T0 + dt.timedelta(seconds=off), 0) for off, v in seg]
        out = f"{scratch}/seg{i}"
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(out)
        paths += [p for p, _ in storage.file_sizes(spark, out)]
    fs, _ = storage._fs_path(spark, scratch)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
    for i, p in enumerate(paths):
        dst = jvm.org.apache.hadoop.fs.Path(f"{folder}/seg-{i:03d}.parquet")
        fs.rename(jvm.org.apache.hadoop.fs.Path(p), dst)
        fs.setTimes(dst, 1_700_000_000_000 + i * 1000, -1)
    return folder


def _ingest(spark, folder, table, ckpt, **kw):
    stream = topic.read_message_stream(spark, folder, files_per_trigger=1)
    q = ingest.stream_ingest(stream, table, ckpt, available_now=True, **kw)
    ingest.run_until_drained(q)


def _snapshot(table):
    return sorted((r["id"], r["city"], r["firstname"]) for r in table.read_snapshot().collect())


def test_stream_ingest_end_to_end(spark, scratch):
    folder = _stage(spark, scratch)
    table = KeyedTable(spark, f"{scratch}/table")
    _ingest(spark, folder, table, f"{scratch}/ckpt")
    assert _snapshot(table) == [("a", "X", "a2"), ("a", "Y", "a3"), ("b", "X", "b2")]
    rep = [tuple(r) for r in table.reports().orderBy("batch_id").select("batch_id", "rows", "rejects", "partitions", "total").collect()]
    # The empty third segment is an empty micro-batch: no report row, totals unchanged.
    assert rep == [(1, 3, 1, 1, 3), (2, 2, 1, 1, 5), (4, 2, 1, 1, 7), (5, 1, 0, 1, 8)]
    rejects = sorted((r["offset"], r["reason"], r["raw"]) for r in spark.read.parquet(table.rejects_dir).collect())
    assert rejects == [(2, "malformed", "{not json"), (4, "missing_key", '{"firstname":"nokey"}'), (6, "missing_key", None)]
    assert table.last_compaction() == 5  # after the second and fourth non-empty batches (2 and 5)
    stored = table.read_snapshot().where(F.col("id") == "a").collect()
    assert {r["state"] for r in stored} == {"S_t"} and {r["address"] for r in stored} == {"a\nb"}
    assert spark.table("users_rt").count() == 3 and spark.table("users").count() == 3


def test_global_scope_stream(spark, scratch):
    folder = _stage(spark, scratch)
    table = KeyedTable(spark, f"{scratch}/table", scope="global")
    _ingest(spark, folder, table, f"{scratch}/ckpt")
    assert _snapshot(table) == [("a", "Y", "a3"), ("b", "X", "b2")]


def test_restart_after_crash_gives_same_table(spark, scratch):
    folder = _stage(spark, scratch)
    table = KeyedTable(spark, f"{scratch}/table")

    def crash(step, batch_id):
        if step == "changes" and batch_id == 2:
            raise RuntimeError("simulated crash")

    with pytest.raises(Exception):
        _ingest(spark, folder, table, f"{scratch}/ckpt", after_step=crash)
    assert table.committed_batches() == [1]
    _ingest(spark, folder, table, f"{scratch}/ckpt")
    assert _snapshot(table) == [("a", "X", "a2"), ("a", "Y", "a3"), ("b", "X", "b2")]
    rep = table.reports().orderBy("batch_id").collect()
    assert [r["batch_id"] for r in rep] == [1, 2, 4, 5] and rep[-1]["total"] == 8
    rejects = spark.read.parquet(table.rejects_dir).select("offset").collect()
    assert sorted(r[0] for r in rejects) == [2, 4, 6]


def test_fresh_checkpoint_on_table_with_batches_is_refused(spark, scratch):
    folder = _stage(spark, scratch)
    table = KeyedTable(spark, f"{scratch}/table")
    _ingest(spark, folder, table, f"{scratch}/ckpt")
    with pytest.raises(RuntimeError, match="already holds batches"):
        topic_stream = topic.read_message_stream(spark, folder)
        ingest.stream_ingest(topic_stream, table, f"{scratch}/other-ckpt", available_now=True)


def test_attach_continues_batch_ids(spark, scratch):
    first = _stage(spark, f"{scratch}/one", SEGMENTS[:2])
    table = KeyedTable(spark, f"{scratch}/table")
    _ingest(spark, first, table, f"{scratch}/ckpt1")
    second = _stage(spark, f"{scratch}/two", [[(10, _rec("c", "Z", "c1"))]])
    _ingest(spark, second, table, f"{scratch}/ckpt2", attach=True)
    assert table.committed_batches() == [1, 2, 3]
    times = [r["ingestion_time"] for r in table.reports().orderBy("batch_id").collect()]
    assert times == sorted(times)


def test_read_message_stream_passes_rows_through(spark, scratch):
    folder = _stage(spark, scratch)
    stream = topic.read_message_stream(spark, folder, files_per_trigger=2)
    q = stream.writeStream.format("parquet").option("path", f"{scratch}/out").option(
        "checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    ingest.run_until_drained(q)
    got = sorted((r["offset"], r["value"]) for r in spark.read.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/out").collect())
    exp = sorted((off, None if v is None else bytearray(v)) for seg in SEGMENTS for off, v in seg)
    assert got == exp


def _batch_df(spark, rows):
    from keyflow.streaming.ingest import prepare_stream

    df = spark.createDataFrame([(None, v, "t", 0, off, T0, 0) for off, v in rows], MESSAGE_SCHEMA)
    return prepare_stream(df)


def test_latest_start_skips_existing_files(spark, scratch):
    folder = _stage(spark, scratch, SEGMENTS[:2])  # files stamped in the past
    stream = topic.read_message_stream(spark, folder, starting="latest", checkpoint=f"{scratch}/ck")
    q = stream.writeStream.format("parquet").option("path", f"{scratch}/out").option(
        "checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    ingest.run_until_drained(q)
    assert spark.read.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/out").count() == 0
    # This message arrives while the query is stopped.
    new = [(None, _rec("z", "X", "z1"), "t", 0, 99, T0, 0)]
    spark.createDataFrame(new, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    stream = topic.read_message_stream(spark, folder, starting="latest", checkpoint=f"{scratch}/ck")
    q = stream.writeStream.format("parquet").option("path", f"{scratch}/out").option(
        "checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    ingest.run_until_drained(q)
    got = [r["offset"] for r in spark.read.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/out").collect()]
    assert got == [99]


def test_messages_out_of_order_are_kept(spark, scratch):
    folder = _stage(spark, scratch, [SEGMENTS[4], SEGMENTS[3], SEGMENTS[0], SEGMENTS[1], SEGMENTS[0]])
    table = KeyedTable(spark, f"{scratch}/table")
    _ingest(spark, folder, table, f"{scratch}/ckpt")
    assert _snapshot(table) == [("a", "X", "a2"), ("a", "Y", "a3"), ("b", "X", "b2")]
    assert table.reports().orderBy("batch_id").collect()[-1]["total"] == 8
    assert [tuple(r) for r in table.ingested_offsets().collect()] == [("t", 0, 0, 7)]
    records = storage.list_dirs(spark, table.offsets_dir)
    assert len(records) == 2  # the last committed one and the one before it


def test_compaction_due_at_a_crash_runs_on_replay(spark, scratch):
    def stop(step, batch_id):
        if (step, batch_id) == ("report", 2):
            raise RuntimeError("stopped for the test")

    folder, table = _stage(spark, scratch), KeyedTable(spark, f"{scratch}/table")
    with pytest.raises(Exception, match="stopped for the test"):
        _ingest(spark, folder, table, f"{scratch}/ckpt", after_step=stop)
    assert table.last_compaction() is None
    writer = ingest.BatchWriter(table)
    writer(ingest.prepare_stream(spark.read.schema(MESSAGE_SCHEMA).parquet(folder)), 1)
    assert table.last_compaction() == 2


@pytest.mark.parametrize("newest", ["base", "batch"])
def test_new_messages_win_over_rows_with_later_times(spark, scratch, newest):
    later = dt.datetime(2100, 1, 1)
    row = lambda batch, time: ("a", f"old{batch}", "L", "e", "p", "d", "x", "X", "S", "1", "C", time, batch, batch)
    early = dt.datetime(2026, 1, 1)
    base, change = (row(0, later), row(1, early)) if newest == "base" else (row(0, early), row(1, later))
    table = KeyedTable(spark, f"{scratch}/users")
    base = spark.createDataFrame([base], TABLE_SCHEMA)
    table.import_history(base, spark.createDataFrame([change, row(2, early)], TABLE_SCHEMA))
    rec = json.dumps({"id": "a", "firstname": "new", "city": "X", "state": "S", "country": "C"})
    ingest.BatchWriter(table, batch_offset=3)(_batch_df(spark, [(5, rec.encode())]), 0)
    assert [r["firstname"] for r in table.read_snapshot().collect()] == ["new"]
