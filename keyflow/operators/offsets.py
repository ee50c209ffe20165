"""Topic positions as ranges of consecutive offsets, so that a record of them stays small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.schema import MESSAGE_POSITION

RANGE_SCHEMA = "topic string, partition int, first_offset long, last_offset long"
_SECTION = 65_536


def merge_ranges(ranges: DataFrame, *within: Column) -> DataFrame:
    """Join ranges of a topic partition that overlap or touch, optionally only ``within`` equal values."""
    order = Window.partitionBy("topic", "partition", *within).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("first_offset") > reached + 1), F.col("first_offset"))
    # The frame takes in equal rows, so repeated ranges get the same start.
    start = F.max("_begins").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    runs = ranges.withColumn("_begins", begins).withColumn("_start", start)
    merged = runs.groupBy("topic", "partition", *within, "_start").agg(F.max("last_offset").alias("last_offset"))
    return merged.select("topic", "partition", F.col("_start").alias("first_offset"), "last_offset")


def offset_ranges(positions: DataFrame) -> DataFrame:
    """The ranges that hold exactly the given positions; repeated ones count once.

    Sections of a topic partition are merged first, so that a busy one is spread over many tasks.
    """
    single = positions.select("topic", "partition", F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"))
    return merge_ranges(merge_ranges(single, F.floor(F.col("first_offset") / _SECTION)))


def positions_within(positions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Those positions that lie in one of the ranges, which must not overlap."""
    asked = positions.select(*MESSAGE_POSITION, F.lit(None).cast("long").alias("last_offset"))
    known = ranges.select("topic", "partition", F.col("first_offset").alias("offset"), "last_offset")
    order = Window.partitionBy("topic", "partition").orderBy("offset", F.col("last_offset").isNull())  # a range before a position that begins it
    both = asked.unionByName(known).withColumn("_reached", F.max("last_offset").over(order))
    return both.where(F.col("last_offset").isNull() & (F.col("offset") <= F.col("_reached"))).select(*MESSAGE_POSITION)


def with_missing(ranges: DataFrame) -> DataFrame:
    """Add ``missing_before``: the offsets between a range and the one before it (NULL for the first)."""
    before = F.lag("last_offset").over(Window.partitionBy("topic", "partition").orderBy("first_offset"))
    return ranges.withColumn("missing_before", F.col("first_offset") - before - 1)
