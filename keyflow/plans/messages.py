"""Jobs over the raw topic (``user_messages``): decoding, parsing, validation and input quality.

Each job takes ``(spark, folder)``, where ``folder`` holds the input tables, and returns a
DataFrame. They share one front half (:func:`keyflow.operators.messages.classify_messages`):
de-duplicate positions, decode, parse, classify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.text import clean_partition_value, hive_path, partition_path, sanitize, single_line
from keyflow.operators import messages as M
from keyflow.functions.records import parse_record
from keyflow.schema import MESSAGE_POSITION, PARTITION_COLUMNS, RECORD_FIELDS
from keyflow.sources import tables

# Size of the HyperLogLog sketches behind approximate counts: 2**14 buckets, about 0.8% relative
# error; small counts are kept exactly in the sketch's list mode.
APPROX_LG_K = 14


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return M.classify_messages(tables.user_messages(spark, folder))


def decode_message_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct message's value bytes as UTF-8 text (invalid bytes become U+FFFD)."""
    msgs = M.dedupe_messages(tables.user_messages(spark, folder).select(*MESSAGE_POSITION, "value"))
    return M.decode_values(msgs).select(*MESSAGE_POSITION, "text")


def parse_user_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct message parsed into the eleven record fields, with a ``corrupt`` flag."""
    msgs = M.dedupe_messages(tables.user_messages(spark, folder).select(*MESSAGE_POSITION, "value"))
    return M.parse_messages(M.decode_values(msgs)).select(*MESSAGE_POSITION, *RECORD_FIELDS, "corrupt")


def split_rejects(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Each distinct message as ``accepted`` or ``rejected`` with reason ``malformed``/``missing_key``.

    The rejected messages, with their raw text and reason, are written to their own table at
    ``rejects_path`` (default: a fresh folder in the session's work folder).
    """
    from keyflow import storage

    cls = _classified(spark, folder)
    out = rejects_path or storage.new_run_dir(spark, "rejects")
    M.rejected(cls).select(*MESSAGE_POSITION, F.col("text").alias("raw"), "reason").write.mode("overwrite").parquet(out)
    return cls.select(*MESSAGE_POSITION, "outcome", "reason")


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected distinct messages counted by reason, to watch input quality."""
    return M.rejected(_classified(spark, folder)).groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def clean_user_messages(spark: SparkSession, folder: str, at=None) -> DataFrame:
    """The consumer's per-row transformation, applied to every distinct message, rejects included.

    Decode, parse, flatten, stamp the ingestion time (``at``, or the query's current time) and
    clean the partition values: NULL to ``unknown``, then unsafe characters to ``_``. An empty
    value stays empty at this step; only the table writer maps it to ``unknown``.
    """
    parsed = M.parse_messages(
        M.decode_values(M.dedupe_messages(tables.user_messages(spark, folder).select(*MESSAGE_POSITION, "value")))
    )
    stamp = F.lit(at).cast("timestamp") if at is not None else None
    out = M.sanitize_partition_values(M.fill_unknown_partitions(M.stamp_ingestion_time(parsed, stamp)))
    return out.select(*MESSAGE_POSITION, *RECORD_FIELDS, "ingestion_time")


def fill_unknown_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed country, state and city with NULL replaced by ``unknown`` and nothing else changed."""
    parsed = parse_user_messages(spark, folder)
    return M.fill_unknown_partitions(parsed).select(*MESSAGE_POSITION, *PARTITION_COLUMNS)


def _raw_geography_values(spark: SparkSession, folder: str) -> DataFrame:
    """(field, raw) for every distinct non-null country/state/city text in geography and messages."""
    parsed = parse_user_messages(spark, folder).select(*PARTITION_COLUMNS)
    geo = tables.geography(spark, folder).select(*PARTITION_COLUMNS)
    both = parsed.unionByName(geo)
    stacked = both.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("raw")) for c in PARTITION_COLUMNS])
        ).alias("v")
    ).select("v.field", "v.raw")
    return stacked.where(F.col("raw").isNotNull()).distinct()


def sanitize_partition_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw geography text with its folder-safe form."""
    raw = _raw_geography_values(spark, folder).select("raw").distinct()
    return raw.select("raw", sanitize("raw").alias("clean"))


def sanitize_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw values of one field that clean to the same folder name.

    ``raw_values`` is sorted in UTF-8 byte order, which is Spark's default string order.
    """
    vals = _raw_geography_values(spark, folder).withColumn("clean", sanitize("raw"))
    grouped = vals.groupBy("field", "clean").agg(
        F.array_sort(F.collect_set("raw")).alias("raw_values"), F.count(F.lit(1)).alias("n")
    )
    return grouped.where(F.col("n") >= 2)


def reject_samples_per_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected text per reason and topic partition: how many messages hold it, and where.

    Sorting by ``first_offset`` shows the texts in order of arrival.
    """
    rejects = M.rejected(_classified(spark, folder))
    return rejects.groupBy("topic", "partition", "reason", F.col("text").alias("raw")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )


def _accepted_clean(spark: SparkSession, folder: str) -> DataFrame:
    return M.clean_partitions(M.accepted(_classified(spark, folder)))


def derive_partition_path(spark: SparkSession, folder: str) -> DataFrame:
    """Bare and folder-style paths of every partition that accepted messages land in."""
    parts = _accepted_clean(spark, folder).select(*PARTITION_COLUMNS).distinct()
    return parts.select(*PARTITION_COLUMNS, partition_path().alias("partition_path"), hive_path().alias("hive_path"))


def single_line_address(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages' addresses with each line feed replaced by a comma and a space."""
    acc = M.accepted(_classified(spark, folder))
    return acc.select(*MESSAGE_POSITION, single_line("address").alias("address"))


def dedupe_replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per topic position, with how many copies of it the topic holds."""
    return M.dedupe_messages(tables.user_messages(spark, folder), count_copies=True)


def unknown_geography_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records whose cleaned place matches no cleaned known place (report only).

    The known places are a small dimension (one row per city), so the anti join broadcasts
    them when their measured size is under the broadcast threshold and shuffles otherwise.
    """
    acc = _accepted_clean(spark, folder)
    known = tables.geography(spark, folder).select(
        *[clean_partition_value(c).alias(c) for c in PARTITION_COLUMNS]
    ).distinct()
    unmatched = acc.join(known, PARTITION_COLUMNS, "left_anti")
    return unmatched.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("id").alias("ids")
    )


def out_of_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose create time is older than an earlier message's in the same topic partition.

    A running maximum over offsets needs the partition's messages in offset order. To keep one
    topic partition (which may hold a third of all messages) from landing in one task, offsets
    are cut into fixed-width ranges: each range computes its own running maximum in parallel,
    the per-range maxima are combined by a small window over ranges, and every message compares
    against max(earlier in its range, all earlier ranges).
    """
    msgs = M.dedupe_messages(
        tables.user_messages(spark, folder).select(*MESSAGE_POSITION, "timestamp")
    ).withColumn("ts_us", F.unix_micros("timestamp"))
    return late_messages(msgs)


# Width of an offset range for the two-level running maximum.
OFFSET_RANGE = 1 << 16


def late_messages(msgs: DataFrame, range_width: int = OFFSET_RANGE) -> DataFrame:
    tp = ["topic", "partition"]
    with_range = msgs.withColumn("rng", F.floor(F.col("offset") / F.lit(range_width)))
    w_in = Window.partitionBy(*tp, "rng").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = with_range.withColumn("prev_local", F.max("ts_us").over(w_in))
    # One row per non-empty offset range.
    ranges = with_range.groupBy(*tp, "rng").agg(F.max("ts_us").alias("range_max"))
    w_r = Window.partitionBy(*tp).orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.withColumn("prev_ranges", F.max("range_max").over(w_r)).drop("range_max")
    joined = local.join(carried, tp + ["rng"], "left")
    prev = F.greatest(F.col("prev_local"), F.col("prev_ranges"))
    late = joined.withColumn("prev_max", prev).where(F.col("prev_max") > F.col("ts_us"))
    return late.select(
        *MESSAGE_POSITION, "timestamp", (F.col("prev_max") - F.col("ts_us")).cast("long").alias("behind_us")
    )


def field_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How often each record field is NULL, empty or blank among accepted messages.

    Messages become one row per field. Equal values meet first, with how often they occur, so that a
    task holds short rows of single values and each value is looked at once.
    """
    values = M.accepted(_classified(spark, folder)).select(*RECORD_FIELDS).unpivot([], RECORD_FIELDS, "field", "value")
    counts = values.groupBy("field", "value").agg(F.count(F.lit(1)).alias("times"))
    value = F.col("value")
    profile = counts.groupBy("field").agg(
        F.sum(F.when(value.isNull(), F.col("times"))).alias("nulls"),
        F.sum(F.when(value == "", F.col("times"))).alias("empties"),
        F.sum(F.when((value != "") & value.rlike(r"^\s+$"), F.col("times"))).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    figures = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("nulls", "empties", "blanks", "distinct_values")]
    fields = spark.createDataFrame([(f,) for f in RECORD_FIELDS], "field string")  # without messages, all figures are 0
    return fields.join(profile, "field", "left").select("field", *figures)


def approx_distinct_users_per_partition(spark: SparkSession, folder: str, lg_k: int = APPROX_LG_K) -> DataFrame:
    """Estimated distinct ids per cleaned partition, from mergeable HyperLogLog sketches.

    Sketches combine partially in every task before the shuffle, so a hot partition costs one
    small sketch per task instead of its distinct ids.
    """
    acc = _accepted_clean(spark, folder)
    est = F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k))
    return acc.groupBy(*PARTITION_COLUMNS).agg(est.cast("long").alias("approx_ids"))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields and JSON types the producers send, declared or not, and in how many messages.

    Parsing into the declared record drops other fields and turns every type into text, so this
    reads each object as a map of variants, which keep the type. The last of repeated fields counts.
    """
    msgs = M.dedupe_messages(tables.user_messages(spark, folder).select(*MESSAGE_POSITION, "value"))
    texts = M.decode_values(msgs).where(~parse_record("text")["corrupt"])
    entries = F.map_entries(F.from_json("text", "map<string, variant>"))
    typed = F.transform(entries, lambda e, i: F.struct(e["key"].alias("field"), i.alias("at"), F.schema_of_variant(e["value"]).alias("type")))
    sent = texts.select(F.array_sort(typed).alias("sent"))
    last = F.filter("sent", lambda e, i: ~e["field"].eqNullSafe(F.get("sent", i + 1)["field"]))
    kind = F.regexp_extract("type", "^[A-Z]+", 0)
    names = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}
    name = F.coalesce(*(F.when(kind == k, F.lit(v)) for k, v in names.items()), F.lit("number"))
    rows = sent.select(F.inline(last)).groupBy("field", name.alias("type")).agg(F.count("*").alias("messages"))
    return rows.select("field", "type", F.col("field").isin(RECORD_FIELDS).alias("declared"), "messages")


def hottest_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` ids with the most accepted messages; ties go to the smaller id.

    The count is a partial-then-final aggregate; the top-k is a ``TakeOrderedAndProject``.
    """
    acc = M.accepted(_classified(spark, folder))
    counts = acc.groupBy("id").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("messages").desc(), F.col("id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def message_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: copies, distinct messages, accepted, rejected, distinct ids, offsets."""
    raw = tables.user_messages(spark, folder)
    copies = raw.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("copies"))
    cls = _classified(spark, folder)
    outcome = cls.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.countDistinct(F.when(F.col("reason").isNull(), F.col("id"))).alias("ids"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return copies.join(outcome, ["topic", "partition"]).select(
        "topic", "partition", "copies", "messages", "accepted", "rejected", "ids", "min_offset", "max_offset"
    )
