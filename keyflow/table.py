"""A keyed, partitioned table kept as plain Parquet datasets: a compacted base and a change log.

Layout under ``root``::

    base/through=N/rev=R/country=…/state=…/city=…/piece=…/
                                                rows compacted up to batch N; a file rewrite adds
                                                revision R + 1
    placed/through=N/rev=R/                     the pieces that this base version holds
    changes/batch_id=N/                         accepted rows of batch N, pre-combined, sorted by partition
                                                (in place=…/ for each partition with ``changes_by_place``)
    rejects/batch_id=N/                         rejected inputs of batch N with raw text and reason
    offsets/batch_id=N/                         ranges of all topic positions ingested up to batch N
    batches/batch_id=N/                         one report row per batch: the batch's commit record

* Every folder is written with ``overwrite`` of its own path only, so replaying a batch replaces
  its own output and nothing else.
* A batch is committed when its report row exists; readers ignore change rows of uncommitted
  batches. A base version is complete when its partitions are recorded under ``placed/``.
* A piece is one hash bucket of the key within one partition, in one version. Its folder name is
  unique to it, so one filter on that name selects exactly the current folders. Without buckets, a
  piece is a whole partition. With ``shared_files`` pieces have no folders: their names and partitions
  are columns of the version's files.
* The read-optimised view reads the newest complete version of each bucket, with no merge. The
  snapshot merges it with the committed batches after the last compaction.
* Compaction writes a new base version holding only the buckets touched since the last one
  (with global scope, the whole table, since a moved key empties a partition).

Every row keeps ``ingestion_time``, ``batch_id`` and ``seq``, so merging twice is harmless.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow import storage
from keyflow.functions.text import partition_path
from keyflow.operators import versions as V
from keyflow.operators import offsets as O
from keyflow.operators.layout import bucket_of
from keyflow.schema import PARTITION_COLUMNS, TABLE_COLUMNS, TABLE_SCHEMA, UNKNOWN

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType(), True),
        T.StructField("rejects", T.LongType(), True),
        T.StructField("partitions", T.LongType(), True),
        T.StructField("total", T.LongType(), True),
        T.StructField("ingestion_time", T.TimestampType(), True),
        T.StructField(
            "high_water",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("topic", T.StringType(), True),
                        T.StructField("partition", T.IntegerType(), True),
                        T.StructField("offset", T.LongType(), True),
                    ]
                )
            ),
            True,
        ),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

# Version of the on-disk layout below; tables cached by input fingerprint are keyed on it too.
LAYOUT_VERSION = 5

# Rows of a piece that one task merges and writes in a compaction; larger pieces are dealt to several.
ROWS_PER_TASK = 200_000

_THROUGH = re.compile(r"through=(\d+)$")
_REV = re.compile(r"rev=(\d+)$")


@dataclass
class KeyedTable:
    """A table keyed by ``key`` and partitioned by ``partition_by``, stored under ``root``.

    ``scope`` is ``"partition"`` (identity = key + partition values) or ``"global"`` (identity =
    key; a record that moves leaves its old partition). Compaction follows every
    ``compact_every``-th committed batch.
    """

    spark: SparkSession
    root: str
    key: str = "id"
    partition_by: list[str] = field(default_factory=lambda: list(PARTITION_COLUMNS))
    scope: str = V.PARTITION_SCOPE
    compact_every: int = 2
    # Hash buckets of the key within each partition: more of them mean more files, but compaction
    # rewrites only the buckets with changes.
    buckets: int = 1
    # One folder per partition within each batch's changes: more files, but cleaning can delete a
    # partition's changes as soon as its own base versions cover them.
    changes_by_place: bool = False
    # Partitions share the files of a version instead of having a folder each: far fewer files when
    # there are many small partitions, but filters skip row groups, not folders, and cleaning writes
    # what remains of a version anew. A reader of a version that is cleaned meanwhile must start again.
    shared_files: bool = False
    bloom_columns: list[str] = field(default_factory=lambda: ["id"])
    # Columns whose per-file statistics are stored with the table after each base write
    # (none by default: the Parquet footers already hold per-row-group statistics).
    stats_columns: list[str] = field(default_factory=list)
    # Base scans by the set of complete versions they were built from: a complete version's
    # files never change, so a scan stays valid until a version is added.
    _scans: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    # Versions and batches that this object wrote, the only ones it may delete.
    _written: set = field(default_factory=set, init=False, repr=False, compare=False)

    # ----- paths and schemas -------------------------------------------------------------

    @property
    def base_dir(self) -> str:
        return f"{self.root}/base"

    @property
    def placed_dir(self) -> str:
        """Which pieces each base version holds, one row each."""
        return f"{self.root}/placed"

    @property
    def changes_dir(self) -> str:
        return f"{self.root}/changes"

    @property
    def rejects_dir(self) -> str:
        return f"{self.root}/rejects"

    @property
    def batches_dir(self) -> str:
        return f"{self.root}/batches"

    @property
    def stats_dir(self) -> str:
        return f"{self.root}/stats"

    @property
    def identity(self) -> list[str]:
        return V.identity_columns(self.key, self.scope, self.partition_by)

    def _base_schema(self) -> T.StructType:
        fields = [f for f in TABLE_SCHEMA.fields if f.name not in self.partition_by]
        fields += [T.StructField("through", T.LongType(), True), T.StructField("rev", T.LongType(), True)]
        fields += [T.StructField(c, T.StringType(), True) for c in [*self.partition_by, "piece"]]
        return T.StructType(fields)

    def _placed_schema(self) -> T.StructType:
        fields = [T.StructField(c, T.StringType(), True) for c in [*self.partition_by, "piece"]]
        numbers = [T.StructField(c, T.LongType(), True) for c in ("rows", "through", "rev")]
        return T.StructType([*fields, T.StructField("bucket", T.IntegerType(), True), *numbers])

    def _piece(self, through: int, rev: int) -> Column:
        """Folder name of a row's piece; it ends in the bucket."""
        return F.concat_ws("-", F.lit(f"v{through}"), F.lit(f"r{rev}"), self._place(), bucket_of(self.key, self.buckets))

    def _place(self) -> Column:
        """A short name for a row's partition that any file system takes."""
        return F.hex(F.xxhash64(*self.partition_by))

    def _changes_schema(self) -> T.StructType:
        # batch_id is not stored in the files; it comes from the batch folder name.
        return TABLE_SCHEMA

    # ----- metadata ----------------------------------------------------------------------

    def base_versions(self) -> list[tuple[int, int]]:
        """Complete base versions as (through, rev), ascending; complete means that its
        partitions are recorded, which happens after all its files are written."""
        out = []
        for name in storage.list_dirs(self.spark, self.placed_dir):
            m = _THROUGH.search(name)
            if not m:
                continue
            for rname in storage.list_dirs(self.spark, f"{self.placed_dir}/{name}"):
                r = _REV.search(rname)
                if r and storage.is_complete(self.spark, f"{self.placed_dir}/{name}/{rname}"):
                    out.append((int(m.group(1)), int(r.group(1))))
        return sorted(out)

    def last_compaction(self) -> int | None:
        v = self.base_versions()
        return v[-1][0] if v else None

    def reports(self) -> DataFrame:
        """One row per committed batch (an empty DataFrame for a new table)."""
        if not storage.path_exists(self.spark, self.batches_dir):
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        return self.spark.read.schema(REPORT_SCHEMA).parquet(self.batches_dir)

    def committed_batches(self) -> list[int]:
        """Ids of committed batches: report folders with a ``_SUCCESS`` marker.

        Batches commit in order and a batch starts only after the previous one committed, so only
        the newest report folders can be incomplete: one folder listing plus a marker check on
        the last two keeps this cheap however long the stream has run.
        """
        ids = sorted(
            int(name.split("=", 1)[1])
            for name in storage.list_dirs(self.spark, self.batches_dir)
            if re.fullmatch(r"batch_id=\d+", name)  # not the folder that only holds the columns
        )
        head, tail = ids[:-2], ids[-2:]
        return head + [b for b in tail if storage.is_complete(self.spark, f"{self.batches_dir}/batch_id={b}")]

    def latest_report(self, before: int | None = None) -> dict | None:
        """The newest committed report row (with ``batch_id`` below ``before``), read from its
        own folder only."""
        ids = [b for b in self.committed_batches() if before is None or b < before]
        if not ids:
            return None
        rows = self.spark.read.schema(REPORT_SCHEMA).parquet(f"{self.batches_dir}/batch_id={ids[-1]}").collect()
        if not rows:
            return None
        row = rows[0].asDict(recursive=True)
        row["batch_id"] = ids[-1]
        return row

    def last_batch(self) -> int:
        b = self.committed_batches()
        return b[-1] if b else 0

    # ----- writes ------------------------------------------------------------------------

    def _writer(self, df: DataFrame):
        """Parquet writer with a Bloom filter per file on each of ``bloom_columns``.

        The adaptive writer keeps candidate sizes up to 1 MiB and stores the smallest that fits
        the file's distinct values, so a small file gets a small filter.
        """
        w = df.write.mode("overwrite")
        if self.bloom_columns:
            w = w.option("parquet.bloom.filter.adaptive.enabled", "true").option("parquet.bloom.filter.max.bytes", "1048576")
        for c in self.bloom_columns:
            w = w.option(f"parquet.bloom.filter.enabled#{c}", "true")
        return w

    def _piece_writer(self, data: DataFrame):
        return self._writer(data) if self.shared_files else self._writer(data).partitionBy(*self.partition_by, "piece")

    def _named_partitions(self, rows: DataFrame) -> DataFrame:
        """The table's columns, with ``unknown`` for an empty partition value: an empty folder name
        would read back as NULL."""
        filled = {c: F.when(F.col(c) == "", F.lit(UNKNOWN)).otherwise(F.col(c)) for c in self.partition_by}
        return rows.select(*TABLE_COLUMNS).withColumns(filled)

    def write_base(self, rows: DataFrame, through: int, rev: int = 0, max_records_per_file: int | None = None) -> None:
        """Write base version ``through``, one folder per partition and bucket, and mark it complete.

        ``rebalance`` lets adaptive execution split a hot partition over several tasks and
        coalesce small ones, so one city holding a large share of all rows never lands in one
        task; rows are sorted by partition and key for tight per-file statistics.
        """
        data = self._named_partitions(rows).withColumn("piece", self._piece(through, rev))
        data = data.hint("rebalance", *self.partition_by, "piece").sortWithinPartitions(*self.partition_by, "piece", self.key)
        w = self._piece_writer(data)
        if max_records_per_file:
            w = w.option("maxRecordsPerFile", str(max_records_per_file))
        w.parquet(f"{self.base_dir}/through={through}/rev={rev}")
        self.record_partitions(through, rev)

    def _merge_pieces(self, current: DataFrame, pending: DataFrame, through: int) -> DataFrame:
        """Base version ``through`` of the pieces in ``current`` and ``pending``, ready to be written.

        Rows move once: dealt by piece, they are merged and written by the same task in the same order.
        The keys of a piece with more than ``ROWS_PER_TASK`` rows are spread over several tasks.
        """
        place = [*self.partition_by, "bucket"]
        stored = self._newest_pieces(self.base_versions()).select(*place, "rows")
        added = pending.select(*self.partition_by, bucket_of(self.key, self.buckets).alias("bucket"), F.lit(1).cast("long").alias("rows"))
        sizes = stored.unionByName(added).groupBy(F.struct(*place).alias("_place")).agg(F.sum("rows").alias("_rows"))
        large = F.broadcast(sizes.where(F.col("_rows") > ROWS_PER_TASK))
        # Only the newest change of an identity is dealt out, however often a key changes.
        rows = current.unionByName(V.latest_per_key(pending, self.identity)).withColumn("bucket", bucket_of(self.key, self.buckets))
        rows = rows.join(large, F.struct(*place) == F.col("_place"), "left")
        share = F.pmod(F.xxhash64(self.key), F.ceil(F.col("_rows") / ROWS_PER_TASK))
        rows = rows.select(*TABLE_COLUMNS, self._piece(through, 0).alias("piece"), F.coalesce(share, F.lit(0)).alias("share"))
        dealt = rows.repartition("piece", "share")
        return V.latest_per_key(dealt, [*self.partition_by, "piece", "share", self.key]).drop("share")

    def record_partitions(self, through: int, rev: int) -> None:
        """Record which pieces a written base version holds; from then on readers use it.

        Reads only the folder names and row counts of the version's files.
        """
        self._written.add(("base", through, rev))
        version = f"through={through}/rev={rev}"
        rows = self.spark.read.schema(self._base_schema()).option("basePath", self.base_dir).parquet(f"{self.base_dir}/{version}")
        bucket = F.substring_index("piece", "-", -1).cast("int").alias("bucket")
        pieces = rows.groupBy(*self.partition_by, "piece", bucket).agg(F.count("*").alias("rows"))
        pieces.write.mode("overwrite").parquet(f"{self.placed_dir}/{version}")

    def write_changes(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's accepted rows, pre-combined, sorted by partition so that filters on
        partition columns skip row groups."""
        out = f"{self.changes_dir}/batch_id={batch_id}"
        self._written.add(("changes", batch_id))
        data = self._named_partitions(rows).drop("batch_id")
        if self.changes_by_place:
            data = data.withColumn("place", self._place()).hint("rebalance", "place")
        data = data.sortWithinPartitions(*(["place"] if self.changes_by_place else []), *self.partition_by, self.key)
        self._writer(data).partitionBy(*(["place"] if self.changes_by_place else [])).parquet(out)

    def write_rejects(self, rejects: DataFrame, batch_id: int) -> None:
        rejects.write.mode("overwrite").parquet(f"{self.rejects_dir}/batch_id={batch_id}")

    @property
    def offsets_dir(self) -> str:
        """Topic positions ingested up to each batch."""
        return f"{self.root}/offsets"

    def _offset_record(self, before: int | None = None) -> int | None:
        """The newest committed batch (before ``before``) that recorded topic positions."""
        stored = {int(n[9:]) for n in storage.list_dirs(self.spark, self.offsets_dir) if n.startswith("batch_id=")}
        return max((b for b in self.committed_batches() if b in stored and (before is None or b < before)), default=None)

    def write_offsets(self, positions: DataFrame, batch_id: int) -> None:
        """Record the batch's positions together with all earlier ones.

        Each record is complete, so its size depends on the gaps in the topic, not on the number of
        messages or batches. Records older than the last committed one go if this object wrote them.
        """
        last = self._offset_record(before=batch_id)
        merged = O.merge_ranges(O.offset_ranges(positions).unionByName(self.ingested_offsets(before=batch_id)))
        merged.write.mode("overwrite").parquet(f"{self.offsets_dir}/batch_id={batch_id}")
        self._written.add(("offsets", batch_id))
        for old in sorted(made[1] for made in self._written if made[0] == "offsets" and last is not None and made[1] < last):
            storage.delete_path(self.spark, f"{self.offsets_dir}/batch_id={old}")
            self._written.discard(("offsets", old))

    def ingested_offsets(self, before: int | None = None) -> DataFrame:
        """Every topic position ingested by committed batches (before ``before``), as ranges of offsets
        that neither overlap nor touch."""
        last = self._offset_record(before)
        if last is None:
            return self.spark.createDataFrame([], O.RANGE_SCHEMA)
        return self.spark.read.schema(O.RANGE_SCHEMA).parquet(f"{self.offsets_dir}/batch_id={last}")

    def write_report(self, report: dict, batch_id: int) -> None:
        """Write the batch's report row; its ``_SUCCESS`` marker commits the batch."""
        fields = [f for f in REPORT_SCHEMA.fields if f.name != "batch_id"]
        hw = [(h["topic"], h["partition"], h["offset"]) for h in report.get("high_water") or []]
        row = tuple(hw if f.name == "high_water" else report.get(f.name) for f in fields)
        df = self.spark.createDataFrame([row], T.StructType(fields)).coalesce(1)
        df.write.mode("overwrite").parquet(f"{self.batches_dir}/batch_id={batch_id}")

    def import_history(self, base: DataFrame, changes: DataFrame, compacted_through: int = 0) -> None:
        """Load an existing table's history: ``base`` is the state through batch 0 and
        ``changes`` the committed batches after it, of which those up to ``compacted_through``
        are already compacted.

        The compacted state (base merged with batches up to ``compacted_through``) becomes one
        base version; only later batches are written to the change log, as pending; every batch
        keeps its report row, so the compaction schedule continues across old and new batches.
        Each kind is written by one job (dynamic partition overwrite replaces only the batches
        present).
        """
        rows = self._named_partitions(changes)
        folded = rows.where(F.col("batch_id") <= F.lit(compacted_through))
        state = V.upsert(self._named_partitions(base), folded, self.key, self.scope, self.partition_by)
        self.write_base(state, compacted_through)
        self.write_stats()
        pending = rows.where(F.col("batch_id") > F.lit(compacted_through))
        folders = ["batch_id"]
        if self.changes_by_place:
            pending, folders = pending.withColumn("place", self._place()), ["batch_id", "place"]
        earlier = set(storage.list_dirs(self.spark, self.changes_dir))
        (
            self._writer(pending.hint("rebalance", *folders).sortWithinPartitions(*folders, *self.partition_by, self.key))
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*folders)
            .parquet(self.changes_dir)
        )
        for name in set(storage.list_dirs(self.spark, self.changes_dir)) - earlier:
            self._written.add(("changes", int(name.split("=", 1)[1])))
        newest = base.agg(F.max("ingestion_time").alias("newest")).collect()[0]["newest"]
        per = changes.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.lit(0).cast("long").alias("rejects"),
            F.countDistinct(*self.partition_by).alias("partitions"),
            F.max("ingestion_time").alias("ingestion_time"),
        )
        # One row per batch: the running total is a small un-partitioned window.
        w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
        # New versions are stamped later than everything stored, so each report holds the latest time
        # of the base and all batches up to its own.
        latest = F.greatest(F.max("ingestion_time").over(w), F.lit(newest).cast("timestamp"))
        rep = per.withColumns({"total": F.sum("rows").over(w).cast("long"), "ingestion_time": latest}).withColumn(
            "high_water", F.lit(None).cast(REPORT_SCHEMA["high_water"].dataType)
        )
        (
            rep.select(*REPORT_SCHEMA.fieldNames()).repartition("batch_id").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.batches_dir)
        )
        # A dynamic-overwrite job commits all batch folders at once; mark each one committed.
        for name in storage.list_dirs(self.spark, self.batches_dir):
            if name.startswith("batch_id="):
                storage.write_text(self.spark, f"{self.batches_dir}/{name}/{storage.SUCCESS}", "")

    # ----- reads -------------------------------------------------------------------------

    def _base_scan(self) -> DataFrame | None:
        """The newest complete version of each partition and bucket as one DataFrame, with
        ``through``, ``rev``, ``piece`` and the partition columns from the folder names.

        The base folder is read once as a partitioned dataset and joined to the names of the current
        pieces. They are broadcast, one short name per folder, so that Spark opens only those folders
        and no large piece is sent to a single task. With global scope only the newest ``through``
        counts: it holds the whole table.
        """
        complete = set(self.base_versions())
        if not complete:
            return None
        cache_key = tuple(sorted(complete))
        if cache_key in self._scans:
            return self._scans[cache_key]
        scan = self._scan_versions(complete)
        self._scans = {cache_key: scan}
        return scan

    def _scan_versions(self, complete: set) -> DataFrame:
        if self.scope == V.GLOBAL_SCOPE:
            top = max(t for t, _ in complete)
            complete = {v for v in complete if v[0] == top}
        return self._scan_pieces(self._newest_pieces(complete))

    def _newest_pieces(self, complete) -> DataFrame:
        """The current piece of each partition and bucket."""
        newest = [F.max_by(c, F.struct("through", "rev")).alias(c) for c in ("piece", "rows")]
        return self._placed(complete).groupBy(*self.partition_by, "bucket").agg(*newest)

    def _scan_pieces(self, pieces: DataFrame) -> DataFrame:
        names = F.broadcast(pieces.select(F.col("piece").alias("_piece")))
        return self.spark.read.schema(self._base_schema()).parquet(self.base_dir).join(names, F.col("piece") == F.col("_piece"), "left_semi")

    def _placed(self, complete) -> DataFrame:
        """The pieces of the given versions."""
        placed = self.spark.read.schema(self._placed_schema()).parquet(self.placed_dir)
        versions = [F.struct(F.lit(t).cast("long"), F.lit(r).cast("long")) for t, r in sorted(complete)]
        return placed.where(F.struct("through", "rev").isin(versions))

    def base_files(self) -> DataFrame:
        """The files the read-optimised view reads: partition, path and size in bytes.

        Comes from Spark's file metadata columns, so no row data is read.
        """
        df = self._base_scan()
        if df is None:
            return self.spark.createDataFrame([], "country string, state string, city string, file string, bytes long")
        return (
            df.select(*self.partition_by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
            .distinct()
        )

    def read_optimized(self) -> DataFrame:
        """State at the last compaction: a plain scan of each partition's newest base files."""
        df = self._base_scan()
        if df is None:
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        return df.select(*TABLE_COLUMNS)

    def read_changes(self, after: int | None = None, upto: int | None = None) -> DataFrame:
        """Committed change rows with ``after < batch_id <= upto``; only those batches' folders are
        listed, so a read costs as much as its own batches, however many are stored."""
        last = self.last_batch()
        upto = last if upto is None else min(upto, last)
        stored = [n for n in storage.list_dirs(self.spark, self.changes_dir) if n.startswith("batch_id=")]
        wanted = [n for n in stored if (after is None or int(n[9:]) > after) and int(n[9:]) <= upto]
        if not wanted:  # a plan that the optimizer knows to be empty
            none = [F.lit(None).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMA.fields]
            return self.spark.range(0).where(F.lit(False)).select(*none)
        df = self.spark.read.schema(self._changes_schema()).option("basePath", self.changes_dir)
        return df.parquet(*(f"{self.changes_dir}/{n}" for n in wanted)).select(*TABLE_COLUMNS)

    def read_snapshot(self, read_optimized: DataFrame | None = None) -> DataFrame:
        """Current state: the read-optimised rows merged with the batches after the last compaction.

        A filter on partition columns written on top is pushed by Catalyst through the merge
        window (its partition keys include them) into both scans.
        """
        ro = read_optimized if read_optimized is not None else self.read_optimized()
        pending = self.read_changes(after=self.last_compaction() or 0)
        return V.upsert(ro, pending, self.key, self.scope, self.partition_by).select(*TABLE_COLUMNS)

    def find(self, column: str, value: str) -> DataFrame:
        """Snapshot rows whose ``column`` equals ``value``, without opening base files that can't matter.

        The stored statistics (``stats_columns``) rule out pieces whose smallest and greatest values
        exclude it. A piece without statistics is read, and so is one whose rows may be newer than
        a matching pending change.
        """
        complete = set(self.base_versions())
        pending = self.read_changes(after=self.last_compaction() or 0)
        if not complete or not storage.is_complete(self.spark, self.stats_dir):
            return self.read_snapshot().where(F.col(column) == F.lit(value))
        if self.scope == V.GLOBAL_SCOPE:
            complete = {v for v in complete if v[0] == max(complete)[0]}
        stats = self.spark.read.parquet(self.stats_dir)
        possible = F.lit(True)
        if f"{column}_min" in stats.columns:
            possible = F.coalesce(F.lit(value).between(F.col(f"{column}_min"), F.col(f"{column}_max")), F.lit(False))
        pieces = stats.groupBy(F.regexp_extract("file", "/piece=([^/]+)/", 1).alias("piece")).agg(F.bool_or(possible).alias("possible"))
        ruled_out = pieces.where(~F.col("possible")).select("piece")
        # With global scope a key's older row can lie in any partition, but always in its bucket.
        place = ["bucket"] if self.scope == V.GLOBAL_SCOPE else [*self.partition_by, "bucket"]
        changed = pending.where(F.col(column) == F.lit(value)).withColumn("bucket", bucket_of(self.key, self.buckets)).select(*place).distinct()
        newest = self._newest_pieces(complete)
        # Two scans, since Spark skips folders by each join's own broadcast; merging a row twice is harmless.
        scans = [self._scan_pieces(newest.join(ruled_out, "piece", "left_anti")), self._scan_pieces(newest.join(changed, place, "left_semi"))]
        current = scans[0].unionByName(scans[1]).select(*TABLE_COLUMNS)
        return V.upsert(current, pending, self.key, self.scope, self.partition_by).select(*TABLE_COLUMNS).where(F.col(column) == F.lit(value))

    def with_path(self, df: DataFrame) -> DataFrame:
        return df.withColumn("partition_path", partition_path(self.partition_by))

    # ----- upkeep ------------------------------------------------------------------------

    def compact(self, upto: int | None = None) -> int | None:
        """Fold every committed pending batch into a new base version; returns it (or None).

        With partition scope only the touched buckets are rewritten: the current base rows of those
        (a ``left_semi`` join to the touched pieces) are merged with the pending rows. The new version is marked complete only after all its
        files are written, so readers never see half of it. Running it again with
        nothing pending changes nothing.
        """
        last = self.last_compaction()
        upto = self.last_batch() if upto is None else min(upto, self.last_batch())
        if last is not None and upto <= last:
            return None
        pending = self.read_changes(after=last or 0, upto=upto)
        current = self.read_optimized()
        if self.scope == V.PARTITION_SCOPE:
            current, pending = self._named_partitions(current), self._named_partitions(pending)
            place = [*(F.col(c) for c in self.partition_by), bucket_of(self.key, self.buckets)]
            touched = pending.select(F.struct(*place).alias("_touched")).distinct()
            current = current.join(F.broadcast(touched), F.struct(*place) == F.col("_touched"), "left_semi")
            merged = self._merge_pieces(current, pending, upto)
            w = self._piece_writer(merged).option("maxRecordsPerFile", str(ROWS_PER_TASK))  # so that reads of a large piece are shared too
            w.parquet(f"{self.base_dir}/through={upto}/rev=0")
            self.record_partitions(upto, 0)
        else:
            self.write_base(V.upsert(current, pending, self.key, self.scope, self.partition_by), upto)
        self.write_stats()
        return upto

    def maybe_compact(self) -> int | None:
        """Compact if the number of committed batches is a multiple of ``compact_every``."""
        n = len([b for b in self.committed_batches() if b > 0])
        if n and n % self.compact_every == 0:
            return self.compact()
        return None

    def _stored(self, folder: str) -> str:
        return f"parquet.`{folder.replace('`', '``')}`"

    def _add_schema_files(self) -> None:
        """Give every folder that the views read one file without rows, so that its columns are known
        before the first batch. Their version and batch numbers are never used."""
        version = "through=-1/rev=0"
        folders = [] if self.shared_files else [*self.partition_by, "piece"]
        place = "".join(f"/{c}={'none' if c == 'piece' else UNKNOWN}" for c in folders)
        base = [f for f in self._base_schema().fields if f.name not in (*folders, "through", "rev")]
        placed = [f for f in self._placed_schema().fields if f.name not in ("through", "rev")]
        changes, report = ([f for f in schema.fields if f.name != "batch_id"] for schema in (TABLE_SCHEMA, REPORT_SCHEMA))
        for path, fields in (
            (f"{self.base_dir}/{version}{place}", base),
            (f"{self.placed_dir}/{version}", placed),
            (f"{self.changes_dir}/batch_id=-1" + ("/place=none" if self.changes_by_place else ""), changes),
            (f"{self.batches_dir}/batch_id=-1", report),
        ):
            if not storage.is_complete(self.spark, path):
                self.spark.createDataFrame([], T.StructType(fields)).coalesce(1).write.mode("overwrite").parquet(path)

    def view_sql(self) -> tuple[str, str]:
        """The snapshot and the read-optimised view as SQL text over the table's folders.

        Spark looks into the folders each time a query names the view, so batches, partitions and
        compactions that came after the view was defined are visible in every session.
        """
        placed, parts = self._stored(self.placed_dir), ", ".join(self.partition_by)
        columns = ", ".join(TABLE_COLUMNS)
        own = ", ".join(f"n.{c}" if c in self.partition_by else f"b.{c}" for c in TABLE_COLUMNS)
        path = f"concat_ws('/', {parts}) AS partition_path"
        newest = f"SELECT {parts}, max_by(piece, struct(through, rev)) AS piece FROM {placed}"
        newest += f" WHERE through = (SELECT max(through) FROM {placed})" if self.scope == V.GLOBAL_SCOPE else " WHERE through >= 0"
        current = f"SELECT {own} FROM {self._stored(self.base_dir)} b JOIN ({newest} GROUP BY {parts}, bucket) n ON b.piece = n.piece"
        pending = (
            f"SELECT {columns} FROM {self._stored(self.changes_dir)} WHERE batch_id > (SELECT coalesce(max(through), 0) FROM {placed})"
            f" AND batch_id IN (SELECT batch_id FROM {self._stored(self.batches_dir)})"
        )
        order = ", ".join(f"{c} DESC NULLS LAST" for c in V.VERSION_ORDER)
        rank = f"row_number() OVER (PARTITION BY {', '.join(self.identity)} ORDER BY {order}) AS age"
        snapshot = f"SELECT {columns}, {path} FROM (SELECT *, {rank} FROM ({current} UNION ALL {pending})) WHERE age = 1"
        return snapshot, f"SELECT {columns}, {path} FROM ({current})"

    def publish_views(self, names: tuple[str, str, str] = ("users", "users_rt", "users_ro"), database: str | None = None) -> None:
        """Register the snapshot as ``users`` and ``users_rt``, the read-optimised view as ``users_ro``.

        The names belong to this session, or with ``database`` to the shared catalog, where every
        session finds them. Registering once is enough: see :meth:`view_sql`.
        """
        self._add_schema_files()
        snapshot, read_optimized = self.view_sql()
        for name, text in zip(names, (snapshot, snapshot, read_optimized), strict=True):
            view = f"VIEW `{database}`.`{name}`" if database else f"TEMPORARY VIEW `{name}`"
            self.spark.sql(f"CREATE OR REPLACE {view} AS {text}")

    # ----- version expiry and file sizing ------------------------------------------------

    def version_status(self, keep: int = 2) -> DataFrame:
        """Which stored versions are retained and which are obsolete, keeping ``keep`` base
        versions per partition.

        Rows (kind, country, state, city, version, status): kind ``base`` per (partition, base
        version), kind ``changes`` per (partition, batch) of the change log. A change row is
        obsolete when its batch is at most the smallest retained base version of its partition;
        batches after the last compaction are pending and never obsolete. Removing the obsolete
        folders leaves both views unchanged, since each reads only retained versions.
        """
        base = self._placed(self.base_versions())
        if self.shared_files:
            base = base.withColumn("path", F.format_string(f"{self.base_dir.replace('%', '%%')}/through=%d/rev=%d", "through", "rev"))
        else:
            base = base.join(self._piece_folders(), "piece")
        base = base.withColumnRenamed("through", "version")
        w = Window.partitionBy(*self.partition_by, "bucket").orderBy(F.col("version").desc(), F.col("rev").desc())
        ranked = base.withColumn("_rank", F.row_number().over(w))
        base_status = ranked.select(
            F.lit("base").alias("kind"),
            *self.partition_by,
            "version",
            F.when(F.col("_rank") <= keep, F.lit("retained")).otherwise(F.lit("obsolete")).alias("status"),
            "path",
        )
        min_kept = ranked.where(F.col("_rank") <= keep).groupBy(*self.partition_by).agg(F.min("version").alias("_min"))
        ch = self.read_changes().select(*self.partition_by, F.col("batch_id").alias("version")).distinct()
        ch = ch.join(min_kept, self.partition_by, "left")
        place = F.concat(F.lit("/place="), self._place()) if self.changes_by_place else F.lit("")
        ch_status = ch.select(
            F.lit("changes").alias("kind"),
            *self.partition_by,
            "version",
            F.when(F.col("version") <= F.col("_min"), F.lit("obsolete")).otherwise(F.lit("retained")).alias("status"),
            F.concat(F.lit(f"{self.changes_dir}/batch_id="), F.col("version").cast("string"), place).alias("path"),
        )
        return base_status.unionByName(ch_status)

    def _piece_folders(self) -> DataFrame:
        """Each stored piece and its folder."""
        rows = []
        depth = "/".join(f"{c}=*" for c in [*self.partition_by, "piece"])
        for through, rev in self.base_versions():
            for path in storage.glob_dirs(self.spark, f"{self.base_dir}/through={through}/rev={rev}/{depth}"):
                rows.append((path.rsplit("piece=", 1)[1], path))
        return self.spark.createDataFrame(rows, "piece string, path string")

    def obsolete_folders(self, keep: int = 2) -> DataFrame:
        """Folders that expiry may remove (kind, path): those of the base and of changes whose every
        row is obsolete. Nothing a retained version needs is listed.
        """
        whole = self.version_status(keep).groupBy("kind", "path").agg(F.bool_and(F.col("status") == "obsolete").alias("_all"))
        return whole.where("_all").select("kind", "path")

    def clean(self, keep: int = 2) -> Counter:
        """Delete the obsolete folders that this object wrote; returns how many of each kind.

        Folders that other runs wrote stay, and :meth:`obsolete_folders` lists them for the store's
        own lifecycle rules. A reader that began before a compaction still finds its files, as long
        as fewer than ``keep`` compactions have followed. With ``shared_files``, obsolete partitions of
        a version are counted and removed one by one: the others are written anew first.
        """
        if self.shared_files:
            return self._clean_shared_files(keep)
        deleted = Counter()
        for row in self.obsolete_folders(keep).collect():
            version = re.search(r"/through=(\d+)/rev=(\d+)/", row["path"])
            batch = re.search(r"/batch_id=(\d+)(/place=\w+)?$", row["path"])
            made = ("base", *map(int, version.groups())) if version else ("changes", int(batch[1]))
            if made in self._written:
                storage.delete_path(self.spark, row["path"])
                deleted[row["kind"]] += 1
        return deleted

    def _clean_shared_files(self, keep: int) -> Counter:
        status = self.version_status(keep).persist()
        gone = F.count_if(F.col("status") == "obsolete").alias("gone")
        deleted, versions, batches, emptied = Counter(), [], [], []
        for row in status.groupBy("kind", "path").agg(gone, F.count("*").alias("all")).where("gone > 0").collect():  # one row per version or batch
            made = (row["kind"], *(int(n) for n in re.findall(r"/(?:through|rev|batch_id)=(\d+)", row["path"][len(self.root) :])))
            if made not in self._written:
                continue
            deleted[row["kind"]] += row["gone"]
            if made[0] == "base":
                versions.append((made[1:], row["gone"] < row["all"]))
            else:
                (batches if row["gone"] < row["all"] else emptied).append(made[1])
        obsolete = status.where(F.col("status") == "obsolete")
        if batches:
            old = F.broadcast(obsolete.where("kind = 'changes'").select(*self.partition_by, F.col("version").alias("batch_id")))
            left = self.read_changes(after=min(batches) - 1, upto=max(batches)).where(F.col("batch_id").isin(batches))
            left = left.join(old, [*self.partition_by, "batch_id"], "left_anti").select(*TABLE_COLUMNS)
            left = left.hint("rebalance", "batch_id").sortWithinPartitions("batch_id", *self.partition_by, self.key)
            self._writer(left).option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.changes_dir)
        for batch in emptied:
            storage.delete_path(self.spark, f"{self.changes_dir}/batch_id={batch}")
        self._rewrite_versions([v for v, some_left in versions if some_left], keep)
        for (through, rev), _ in versions:
            for folder in (self.placed_dir, self.base_dir):  # readers look for versions in the first
                storage.delete_path(self.spark, f"{folder}/through={through}/rev={rev}")
            self._written.discard(("base", through, rev))
        status.unpersist()
        return deleted

    def _rewrite_versions(self, versions: list[tuple[int, int]], keep: int) -> None:
        """Write the retained pieces of some versions as the next revision of each, in one job."""
        if not versions:
            return
        newest_first = Window.partitionBy(*self.partition_by, "bucket").orderBy(F.desc("through"), F.desc("rev"))
        ranked = self._placed(self.base_versions()).withColumn("_rank", F.row_number().over(newest_first))
        chosen = F.struct("through", "rev").isin([F.struct(F.lit(t).cast("long"), F.lit(r).cast("long")) for t, r in versions])
        placed = ranked.where((F.col("_rank") <= keep) & chosen).drop("_rank")
        folders = [f"{self.base_dir}/through={t}/rev={r}" for t, r in versions]
        rows = self.spark.read.schema(self._base_schema()).option("basePath", self.base_dir).parquet(*folders)
        rows = rows.join(F.broadcast(placed.select("piece")), "piece", "left_semi")
        name = F.concat(F.substring_index("piece", "-", 1), F.lit("-r"), F.col("rev") + 1, F.lit("-"), F.substring_index("piece", "-", -2))
        for df, folder, order in ((rows, self.base_dir, [*self.partition_by, self.key]), (placed, self.placed_dir, [])):
            moved = df.withColumn("piece", name).withColumn("rev", F.col("rev") + 1).hint("rebalance", "through")
            moved = moved.sortWithinPartitions("through", "rev", *order)
            (self._writer(moved) if order else moved.write).mode("append").partitionBy("through", "rev").parquet(folder)
        for through, rev in versions:
            storage.write_text(self.spark, f"{self.placed_dir}/through={through}/rev={rev + 1}/{storage.SUCCESS}", "")
            self._written.add(("base", through, rev + 1))

    def written_files(self) -> DataFrame:
        """Every stored base file: the version it belongs to, its size and its number of rows."""
        rows = self.spark.read.schema(self._base_schema()).parquet(self.base_dir)
        file = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")]
        return rows.select("through", "rev", *file).groupBy("through", "rev", "file", "bytes").agg(F.count("*").alias("rows"))

    def rewrite_small_files(self, target_bytes: int = 134217728) -> DataFrame:
        """Rewrite the partitions that hold two or more files under ``target_bytes``.

        Each such partition's rows are written together as a new revision of its base version,
        in about bytes / ``target_bytes`` files, rounded up;
        readers switch to the revision only once it is complete. Partitions
        without small files keep their files. Returns files and bytes per partition before and
        after.
        """
        before = self.base_files()
        per = before.groupBy(*self.partition_by).agg(
            F.count(F.lit(1)).alias("files_before"),
            F.sum("bytes").alias("bytes_before"),
            F.count_if(F.col("bytes") < target_bytes).alias("small"),
        )
        todo = per.where(F.col("small") >= 2)
        rows = self.read_optimized()
        picked = rows.join(todo.select(*self.partition_by), self.partition_by, "left_semi")
        # Files per rewritten partition: its bytes over the target, rounded up, numbered through
        # over all partitions (one row each).
        earlier = Window.orderBy(*self.partition_by).rowsBetween(Window.unboundedPreceding, -1)
        slots = todo.select(
            *self.partition_by, F.greatest(F.lit(1), F.ceil(F.col("bytes_before") / F.lit(target_bytes))).alias("_files")
        ).withColumn("_first", F.coalesce(F.sum("_files").over(earlier), F.lit(0)))
        total = slots.agg(F.sum("_files")).collect()[0][0]
        if not total:
            return per.select(
                *self.partition_by, "files_before", "bytes_before",
                F.col("files_before").alias("files_after"), F.col("bytes_before").alias("bytes_after"),
            )
        # Each row goes to one of its partition's file slots by a hash of its key, so a hot
        # partition is written by several tasks in parallel, each producing one file of about
        # the target size.
        slot = (F.col("_first") + F.pmod(F.xxhash64(self.key), F.col("_files"))).cast("int")
        slotted = picked.join(slots, self.partition_by).withColumn("_slot", slot)
        data = slotted.repartitionById(int(total), "_slot")
        through = self.last_compaction() or 0
        rev = max([r for t, r in self.base_versions() if t == through], default=-1) + 1
        out = f"{self.base_dir}/through={through}/rev={rev}"
        data = data.select(*TABLE_COLUMNS, self._piece(through, rev).alias("piece"))
        data = data.sortWithinPartitions(*self.partition_by, "piece", self.key)
        self._piece_writer(data).parquet(out)
        self.record_partitions(through, rev)
        after = self.base_files().groupBy(*self.partition_by).agg(
            F.count(F.lit(1)).alias("files_after"), F.sum("bytes").alias("bytes_after")
        )
        return per.join(after, self.partition_by, "left").select(
            *self.partition_by, "files_before", "bytes_before", "files_after", "bytes_after"
        )

    def write_stats(self) -> None:
        """Store the per-file statistics of the read-optimised files under ``stats/``.

        Readers (and planners outside Spark) use them to skip whole files; they are refreshed
        after every base write, so they always describe the current files.
        """
        if self.stats_columns:
            self.file_stats(self.stats_columns).coalesce(1).write.mode("overwrite").parquet(self.stats_dir)

    def file_stats(self, cols: list[str] | None = None) -> DataFrame:
        """Per-file statistics of the read-optimised files: rows, and min, max and NULL count per
        column (default firstname and email), keyed by file path and partition.

        Parquet footers already hold per-row-group min/max, which readers use to skip row groups;
        this table-level summary lets a planner skip whole files before opening them.
        """
        from keyflow.operators.layout import column_stats

        df = self._base_scan()
        if df is None:
            return self.spark.createDataFrame([], "file string")
        df = df.withColumn("file", F.col("_metadata.file_path"))
        return column_stats(df, cols or ["firstname", "email"], [*self.partition_by, "file"])
