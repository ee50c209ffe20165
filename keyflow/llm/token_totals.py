"""Keep token totals by source, language and tokenizer up to date from changes alone.

A batch of changes is reduced to signed sums and stored in a folder of its own, which counts from
the moment Spark marks it complete. A batch that is sent again changes nothing, one that failed
half-way is replaced, and the totals are the sum over all batches; no earlier row is ever rewritten.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow import storage
from keyflow.llm import tables, textscan
from keyflow.llm.tokens import TokenIds
from keyflow.sources.tables import read_table

KEYS = ["source", "lang", "tokenizer"]
_SUMS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


class TokenTotals:
    """Totals in a shared folder. A batch is known by its number."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Add a batch of changes, unless that batch was added before.

        changes needs source, lang, tokenizer, change and tokens; a revision also needs old_tokens.
        An insert adds a document, a delete takes one away with the tokens it had, and a revision
        replaces old_tokens by tokens. Null tokens count as 0. Other kinds of change are refused.
        """
        folder = f"{self.root}/batch={int(batch)}"
        if storage.is_complete(self.spark, folder):
            return False
        if "old_tokens" not in changes.columns:
            changes = changes.withColumn("old_tokens", F.lit(0))
        kind = F.col("change")
        unknown = F.raise_error(F.concat(F.lit("not a kind of change: "), F.coalesce(kind, F.lit("null")))).cast("long")
        tokens, old = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
        sign = F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(unknown)
        added = F.when(kind == "revise", tokens - old).otherwise(sign * tokens)
        changes.groupBy(*(F.col(k).cast("string").alias(k) for k in KEYS)).agg(
            F.sum(sign).cast("long").alias("documents"), F.sum(added).cast("long").alias("tokens")
        ).write.mode("overwrite").parquet(folder)
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer; groups that are gone are left out."""
        names = [n for n in storage.list_dirs(self.spark, self.root) if storage.is_complete(self.spark, f"{self.root}/{n}")]
        if not names:
            return self.spark.createDataFrame([], _SUMS)
        sums = self.spark.read.schema(_SUMS).parquet(*(f"{self.root}/{n}" for n in names))
        return sums.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0 or tokens <> 0")


def count_tokens(documents: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """Replace the text of every document by its number of tokens; a null text has none."""

    def run(batches):
        ids = TokenIds(tokenizer, folder)
        for batch in textscan.pieces(batches, "text"):
            _, offsets = ids.encode(*textscan.flat(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(np.diff(offsets))], names=[*names, "tokens"])

    others = documents.drop("text", "tokens")
    names = others.columns
    texts = documents.select(*names, F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, tables.extended(others.schema, tokens="long"))


def corpus_token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count all documents' tokens, then move those not in English to a vocabulary for many languages.

    The second batch takes the old counts away and adds the new ones; it is sent twice, as after a
    lost reply, and counts once.
    """
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")
    general, many = "byte_bpe_50k", "byte_bpe_multi_50k"
    counted = tables.cut_lineage(count_tokens(documents, general))
    totals = TokenTotals(spark, storage.new_run_dir(spark, "token-totals"))
    totals.commit(1, counted.withColumns({"tokenizer": F.lit(general), "change": F.lit("insert")}))
    foreign = F.coalesce(F.col("lang") != "en", F.lit(True))
    gone = counted.filter(foreign).withColumns({"tokenizer": F.lit(general), "change": F.lit("delete")})
    new = count_tokens(documents.filter(foreign), many).withColumns({"tokenizer": F.lit(many), "change": F.lit("insert")})
    for _ in range(2):
        totals.commit(2, gone.unionByName(new))
    return totals.totals()
