"""Streaming ingest: topic messages to the keyed table, one micro-batch at a time.

The stream itself is stateless: decode, parse and stamp the ingestion time (fixed per
micro-batch by Structured Streaming, and the same again if the batch is replayed). Each
micro-batch then goes through :class:`BatchWriter` inside ``foreachBatch``:

1. de-duplicate re-copied messages (same topic, partition and offset). Messages may arrive out of
   order, so those at or below the topic partition's high-water mark are looked up among the stored
   ranges of positions: only what an earlier batch really ingested is dropped;
2. split accepted rows from rejects (``malformed``, ``missing_key``);
3. pre-combine accepted rows per identity (the greater offset wins, also over rows that earlier
   batches stored) and write them as the batch's change folder; write the rejects; write the report row, which commits the batch;
4. compact after every second committed batch.

Every write replaces only the batch's own folders, and a batch whose report already exists is
skipped, so replays after a crash are harmless (at-least-once delivery, exactly-once effects).
Write errors propagate, so a failed batch is retried on restart instead of being lost.
"""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow import storage
from keyflow.functions.records import parse_record, reject_reason
from keyflow.functions.text import clean_partition_value, decode_utf8
from keyflow.operators import versions as V
from keyflow.operators.offsets import positions_within
from keyflow.schema import MESSAGE_POSITION, PARTITION_COLUMNS, RECORD_FIELDS, TABLE_COLUMNS
from keyflow.table import KeyedTable


def prepare_stream(messages: DataFrame) -> DataFrame:
    """The stateless per-row part: decode, parse, classify, clean, stamp the ingestion time."""
    parsed = messages.select(
        *MESSAGE_POSITION,
        decode_utf8("value").alias("text"),
    ).withColumn("_p", parse_record("text"))
    out = parsed.select(
        *MESSAGE_POSITION,
        "text",
        *[F.col("_p")[f].alias(f) for f in RECORD_FIELDS],
        reject_reason(F.col("_p")).alias("reason"),
        F.current_timestamp().alias("ingestion_time"),
    )
    return out


class BatchWriter:
    """The ``foreachBatch`` function: writes one micro-batch into a :class:`KeyedTable`."""

    def __init__(self, table: KeyedTable, batch_offset: int = 1, refresh_views: bool = True, after_step=None):
        self.table = table
        self.batch_offset = batch_offset
        self.refresh_views = refresh_views
        self.published = False
        # Optional callback(step, batch_id) after each write step, for monitoring and fault tests.
        self.after_step = after_step

    def _step(self, step: str, batch_id: int) -> None:
        if self.after_step is not None:
            self.after_step(step, batch_id)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        t = self.table
        batch_id = int(epoch_id) + self.batch_offset
        committed = t.committed_batches()
        batches_before = len([b for b in committed if 0 < b < batch_id])
        if batch_id in set(committed):
            # Replay of a committed batch: its rows are complete, but a stop may have come before
            # the compaction that was due.
            if (t.last_compaction() or 0) < batch_id:
                self._finish(batch_id, batches_before)
            return
        prev = self._previous(batch_id)
        late = F.coalesce(F.col("offset") <= F.col("hw"), F.lit(False))
        msgs = batch.dropDuplicates(MESSAGE_POSITION).join(F.broadcast(prev["high_water"]), ["topic", "partition"], "left")
        # Cleaned once here, since several of the steps below need the partition values.
        cleaned = {c: clean_partition_value(c) for c in PARTITION_COLUMNS}
        msgs = msgs.withColumns({"late": late, **cleaned}).drop("hw").persist()
        fresh = msgs
        try:
            if not msgs.where("late").isEmpty():
                known = positions_within(msgs.where("late"), t.ingested_offsets(before=batch_id))
                fresh = msgs.where("not late").unionByName(msgs.where("late").join(known, MESSAGE_POSITION, "left_anti")).persist()
            self._write(fresh, batch_id, prev, batches_before)
        finally:
            fresh.unpersist()
            msgs.unpersist()

    def _previous(self, batch_id: int) -> dict:
        """What earlier batches left, from the newest committed report alone: the running
        total, the last ingestion time, and the cumulative greatest ingested offset per topic
        partition (one entry per topic partition)."""
        rep = self.table.latest_report(before=batch_id) or {}
        if not rep:  # a table that has a base but no batches yet
            rep = self.table.read_optimized().agg(F.max("ingestion_time").alias("ingestion_time")).collect()[0].asDict()
        marks = [(h["topic"], h["partition"], h["offset"]) for h in rep.get("high_water") or []]
        hw = self.table.spark.createDataFrame(marks, "topic string, partition int, hw long")
        return {
            "total": int(rep.get("total") or 0),
            "last_time": rep.get("ingestion_time"),
            "high_water": hw,
            "marks": {(t, p): o for t, p, o in marks},
        }

    def _write(self, msgs: DataFrame, batch_id: int, prev: dict, batches_before: int) -> None:
        t = self.table
        place = F.when(F.col("reason").isNull(), F.struct(*PARTITION_COLUMNS))
        stats = msgs.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("reason").isNotNull()).alias("rejects"),
            F.max("ingestion_time").alias("ingestion_time"),
            F.countDistinct(place).alias("partitions"),
        ).collect()[0]
        if stats["rows"] == 0:
            return  # an empty batch writes nothing and leaves the totals alone
        stamp = F.col("ingestion_time")
        if prev["last_time"] is not None:
            # Versions must sort after everything stored, even if a clock runs behind.
            stamp = F.greatest(stamp, F.lit(prev["last_time"]) + F.expr("INTERVAL 1 MICROSECOND"))
        acc = msgs.where(F.col("reason").isNull()).select(
            *[c for c in RECORD_FIELDS if c not in PARTITION_COLUMNS],
            *PARTITION_COLUMNS,
            stamp.alias("ingestion_time"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.col("offset").alias("seq"),
        )
        combined = V.latest_per_key(acc, t.identity)
        if not msgs.where("late").isEmpty():
            stored = t.read_snapshot().where(F.col("batch_id") >= self.batch_offset)
            stored = stored.select(*t.identity, F.col("seq").alias("stored_seq"))
            newer = F.coalesce(F.col("stored_seq") > F.col("seq"), F.lit(False))
            combined = combined.join(stored, t.identity, "left").where(~newer)
        t.write_changes(combined.select(*TABLE_COLUMNS), batch_id)
        self._step("changes", batch_id)
        t.write_rejects(
            msgs.where(F.col("reason").isNotNull()).select(*MESSAGE_POSITION, F.col("text").alias("raw"), "reason"),
            batch_id,
        )
        self._step("rejects", batch_id)
        t.write_offsets(msgs.select(*MESSAGE_POSITION), batch_id)
        # Cumulative high-water marks: one entry per topic partition seen so far.
        marks = dict(prev["marks"])
        for r in msgs.groupBy("topic", "partition").agg(F.max("offset").alias("hw")).collect():
            key = (r["topic"], r["partition"])
            marks[key] = max(marks.get(key, r["hw"]), r["hw"])
        hw = [{"topic": t, "partition": p, "offset": o} for (t, p), o in sorted(marks.items())]
        last_stamp = stats["ingestion_time"]
        if prev["last_time"] is not None:
            last_stamp = max(last_stamp, prev["last_time"] + timedelta(microseconds=1))
        t.write_report(
            {
                "rows": int(stats["rows"]),
                "rejects": int(stats["rejects"]),
                "partitions": int(stats["partitions"]),
                "total": prev["total"] + int(stats["rows"]),
                "ingestion_time": last_stamp,
                "high_water": hw,
            },
            batch_id,
        )
        self._step("report", batch_id)
        self._finish(batch_id, batches_before)

    def _finish(self, batch_id: int, batches_before: int) -> None:
        """Compact if due, and refresh the views."""
        t = self.table
        if (batches_before + 1) % t.compact_every == 0:
            t.compact()
        self._step("compaction", batch_id)
        if self.refresh_views and not self.published:
            t.publish_views()  # later batches show without registering again
            self.published = True


def _has_progress(spark: SparkSession, checkpoint: str) -> bool:
    return bool(storage.list_dirs(spark, checkpoint)) and storage.path_exists(spark, f"{checkpoint}/offsets")


def _attach_marker(table: KeyedTable, checkpoint: str) -> str:
    h = hashlib.sha1(checkpoint.encode()).hexdigest()[:16]
    return f"{table.root}/streams/{h}"


def stream_ingest(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: str | None = "10 seconds",
    available_now: bool = False,
    attach: bool = False,
    refresh_views: bool = True,
    after_step=None,
) -> StreamingQuery:
    """Start the ingest of a message stream into ``table``; returns the running query.

    ``trigger`` is the processing-time interval; ``available_now`` drains what is there and
    stops (backfills, tests). A fresh checkpoint against a table that already holds batches is
    refused, since batch ids would restart and collide, unless ``attach`` is set: then the
    stream's batch ids continue after the table's last batch, and that offset is recorded so a
    restart from the same checkpoint keeps it.
    """
    spark = messages.sparkSession
    marker = _attach_marker(table, checkpoint)
    if _has_progress(spark, checkpoint):
        offset_txt = storage.read_text(spark, marker)
        offset = int(offset_txt.strip()) if offset_txt else 1
    else:
        last = table.last_batch()
        if last > 0 and not attach:
            raise RuntimeError(
                f"table {table.root} already holds batches up to {last}; "
                "resume from its checkpoint or pass attach=True"
            )
        offset = last + 1
        storage.write_text(spark, marker, str(offset))
    writer = BatchWriter(table, batch_offset=offset, refresh_views=refresh_views, after_step=after_step)
    q = prepare_stream(messages).writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if available_now:
        q = q.trigger(availableNow=True)
    elif trigger:
        q = q.trigger(processingTime=trigger)
    return q.outputMode("update").start()


def run_until_drained(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Block until an ``availableNow`` query has processed everything, re-raising its error."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
