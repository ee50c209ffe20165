"""JSON Lines exports: read lines into records, quarantine bad lines, write exports.

Lines are read as text (one row per line, with file and line number) so every line can be
classified and a rejected line keeps its exact raw text; parsing then uses the declared record
schema. Writing uses Spark's JSON writer, chunked by ``maxRecordsPerFile``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.records import parse_record, reject_reason, strip_line
from keyflow.functions.text import is_blank
from keyflow.schema import RECORD_FIELDS, RECORD_SCHEMA

# An export file holds at most this many records.
ROWS_PER_FILE = 10_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines files as (file, line_number, line), line numbers 1-based within each file.

    A large file is split across tasks as usual. Each split numbers its own lines in order; the
    number of lines in earlier splits of the same file (a small relation: one row per split) is
    added as an offset, so no file is funnelled through one task.
    """
    from pyspark.sql import Window

    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    per_split = raw.groupBy("file", "_start").agg(F.count(F.lit(1)).alias("_n"))
    w_files = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.withColumn("_off", F.coalesce(F.sum("_n").over(w_files), F.lit(0))).drop("_n")
    w_in = Window.partitionBy("file", "_start").orderBy("_pos")
    local = raw.withColumn("_ln", F.row_number().over(w_in))
    out = local.join(offsets, ["file", "_start"])
    return out.select("file", (F.col("_off") + F.col("_ln")).cast("long").alias("line_number"), "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with their parsed record fields and ``reason`` (NULL when accepted).

    One leading U+FEFF and one trailing carriage return are ignored; a line that is then empty
    or all white space is skipped (``skipped`` is true), neither loaded nor rejected.
    """
    text = strip_line("line")
    parsed = lines.withColumn("_text", text).withColumn("_p", parse_record("_text"))
    return parsed.select(
        *lines.columns,
        is_blank("_text").alias("skipped"),
        *[F.col("_p")[f].alias(f) for f in RECORD_FIELDS],
        reject_reason(F.col("_p")).alias("reason"),
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    j = classify_lines(lines)
    return j.where(~F.col("skipped") & F.col("reason").isNull())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines: file, line_number, the raw line exactly as stored, and the reason."""
    j = classify_lines(lines)
    return j.where(~F.col("skipped") & F.col("reason").isNotNull()).select(
        "file", "line_number", F.col("line").alias("raw"), "reason"
    )


def read_jsonl(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Scan JSON Lines with the declared record schema through Spark's JSON reader.

    ``strict`` fails on the first malformed line (``FAILFAST``); otherwise malformed lines give
    NULL fields.
    """
    return spark.read.schema(RECORD_SCHEMA).option("mode", "FAILFAST" if strict else "PERMISSIVE").json(path)


def write_jsonl(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Overwrite a JSON Lines export: one object per line with every record field, NULLs kept.

    Each task writes its own files, none above ``rows_per_file`` lines; row order is unspecified.
    """
    (
        df.select(*RECORD_FIELDS)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", str(rows_per_file))
        .option("ignoreNullFields", "false")
        .json(path)
    )

