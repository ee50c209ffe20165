"""Readers for the workload's input tables, stored as one Parquet dataset per table name.

Each reader declares its columns, so only those reach the scan (column pruning) and filters
written on top push down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.schema import TABLE_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def user_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The topic as delivered: key, value, topic, partition, offset, timestamp, timestampType."""
    return read_table(spark, folder, "user_messages")


def user_lines(spark: SparkSession, folder: str) -> DataFrame:
    """JSON Lines export files, one row per line: file, line_number, line."""
    return read_table(spark, folder, "user_lines")


def geography(spark: SparkSession, folder: str) -> DataFrame:
    """Known places: geo_id, country, state, city, zip_prefix."""
    return read_table(spark, folder, "geography")


def user_base(spark: SparkSession, folder: str) -> DataFrame:
    """The table's compacted base before the first change batch (batch 0)."""
    return read_table(spark, folder, "user_base").select(*TABLE_COLUMNS)


def user_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted change rows of batches 1 onwards, as stored.

    A row repeated whole is the same version written twice; callers that need versions use
    :func:`distinct_changes`.
    """
    return read_table(spark, folder, "user_changes").select(*TABLE_COLUMNS)


def distinct_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows with whole-row repeats removed.

    Repeats are equal in every column, so ``distinct`` is exact; it plans as a hash aggregate
    with partial de-duplication in every task before the shuffle.
    """
    return user_changes(spark, folder).distinct()

