"""Turn raw documents into packed training sequences, one stage after the other.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is stored as Parquet before the
next stage reads it. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.llm.decontamination import find_benchmark_overlap
from keyflow.llm.near_duplicates import link_near_duplicates
from keyflow.llm.packing import pack_documents
from keyflow.llm.repeats import remove_repeats
from keyflow.llm.tables import cut_lineage
from keyflow.llm.toxicity import fit_severity, score_severity
from keyflow.sources.tables import read_table
from keyflow.storage import new_run_dir

TOO_TOXIC = 0.5
SIMILAR_PERCENT = 80
SHINGLE_WORDS = 5


def _bundled(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and all but the text in one more, where no new column can clash with them."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("rest"))


def _unbundled(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in columns))


def _text_key():
    """Ids may be missing or shared, so rows are told apart by their text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    scored = score_severity(_bundled(docs), fit_severity(docs, read_table(spark, sf_dir, "labels")))
    return _unbundled(scored.filter(F.col("toxicity") < TOO_TOXIC), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most five-word sequences.

    A document without an id is kept only if its whole group has none. Texts without words are no
    copies of each other; of equal rows among them one stays.
    """
    keys = docs.select(_text_key().alias("key"), F.col("doc_id").alias("id"), "text")
    groups = link_near_duplicates(keys.select(F.col("key").alias("doc_id"), "text"), SIMILAR_PERCENT, SHINGLE_WORDS)
    groups = groups.select(F.col("doc_id").alias("of"), "component_id", "n_shingles").distinct()
    times = keys.groupBy("key", "id").agg(F.count("*").alias("times")).join(groups, F.col("key") == F.col("of"))
    alone = F.when(F.col("n_shingles") == 0, F.col("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "key", "times")).alias("first")
    kept = cut_lineage(times.groupBy("component_id", alone.alias("alone")).agg(first).select("first.key", "first.id", "first.times"))

    def rows(chosen: DataFrame) -> DataFrame:
        return docs.join(chosen, (_text_key() == chosen["key"]) & docs["doc_id"].eqNullSafe(chosen["id"]), "left_semi")

    return rows(kept.filter("times = 1")).union(rows(kept.filter("times > 1")).dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long strings that occur more than once; documents made of nothing else go."""
    cut = remove_repeats(_bundled(docs), whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    cut = _unbundled(cut.filter("n_removed = 0 or trim(text) <> ''"), docs.columns)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    found = find_benchmark_overlap(docs.select(_text_key().alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    hits = found.filter("n_hit > 0").select(F.col("doc_id").alias("hit"))
    return docs.join(hits, _text_key() == hits["hit"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir; stages are stored in the shared work folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
