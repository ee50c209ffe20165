"""Find phrases whose words occur together far more often than their parts suggest.

Counting goes level by level: a phrase of two words can only be frequent if both words are, and a
longer one only if all pairs of neighbours in it are, so each pass over the texts sends on just those.
A pass over short codes first rules out nearly all phrases that are rare. All counts stay exact.

Estimation then works on sorted count streams: Spark's merge joins walk the candidates and the counts
side by side, ordered by a candidate's first part for its left counts, by the rest for its right
counts, and by the phrase without its first or last word for its extensions.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from keyflow.llm import tables, textscan
from keyflow.sources.tables import read_table

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
_EDGE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_WORD = ~(_EDGE | np.isin(np.arange(256), [0x20, 0x09]))


def _phrases(shortest: int, longest: int, frequent=None, candidates=None, codes_only: bool = False):
    """Count the phrases of `shortest` to `longest` words per batch.

    frequent filters the single words of pairs, or the pairs of neighbours in longer phrases, and
    candidates the phrases themselves. With codes_only, 32-bit codes stand for phrases, and those
    of one code are counted together.
    """

    def run(batches):
        for batch in textscan.pieces(batches, "text"):
            data, offsets = textscan.flat(batch.column("text"))
            data = textscan.lower(data)
            starts, ends, before = textscan.word_spans(data, offsets, _WORD)
            text = np.repeat(np.arange(batch.num_rows), np.diff(before))
            stretch = np.cumsum(_EDGE[data])[starts] + text  # words of one stretch have one number
            # Keep one space after each word, so that a phrase is a slice of the bytes.
            separator = np.zeros(len(data) + 1, bool)
            separator[ends] = True
            inside = _WORD[data]
            kept = inside | separator[:-1]
            place = np.append(0, np.cumsum(kept))
            starts, ends = place[starts], place[ends]
            data = np.where(inside[kept], data[kept], 0x20).astype(np.uint8)

            language = batch.column("lang").dictionary_encode()
            names = language.dictionary
            # Mixed once more, since a word can be a language's name: their plain hashes would cancel out.
            salt = textscan.mix(textscan.span_hashes(*_spans(names))) if len(names) else np.zeros(0, np.uint64)
            of_text = language.indices.to_numpy(zero_copy_only=False)

            def codes(k, starts=starts, ends=ends, text=text, data=data, salt=salt, of_text=of_text):
                many = max(0, len(starts) - k + 1)
                return textscan.mix(textscan.span_hashes(data, starts[:many], ends[k - 1 :]) ^ salt[of_text[text[:many]]])

            if frequent is not None:
                part = min(2, shortest - 1)
                known = tables.may_hold(frequent.value, codes(part))
            short = []
            for words in range(shortest, longest + 1):
                many = max(0, len(starts) - words + 1)
                whole = stretch[:many] == stretch[words - 1 :]
                if frequent is not None:
                    for first in range(words - part + 1):
                        whole &= known[first : first + many]
                at = np.flatnonzero(whole)
                found = codes(words)[at]
                if codes_only:
                    short.append(found.astype(np.uint32))
                    continue
                if candidates is not None:
                    likely = tables.may_hold(candidates.value, found)
                    at, found = at[likely], found[likely]
                found, first, count = np.unique(found, return_index=True, return_counts=True)
                at = at[first]
                raw = data.tobytes()
                phrases = [raw[s:e] for s, e in zip(starts[at].tolist(), ends[at + words - 1].tolist(), strict=True)]
                language_of = names.take(pa.array(of_text[text[at]]))
                columns = [language_of, pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(tables.signed(found)), pa.array(np.full(len(at), words, np.int32)), pa.array(count)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "code", "words", "times"])
            if codes_only:
                found, count = np.unique(np.concatenate(short), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int32)), pa.array(count.astype(np.int32))], names=["code", "times"])

    return run


def _spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = textscan.flat(texts)
    return data, offsets[:-1], offsets[1:]


def count_phrases(texts: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases up to `longest` words that occur at least `least` times, and all words' totals.

    Returns (lang, phrase, words, times) and (lang, n). texts needs lang and text, both without nulls.
    """
    levels, totals, frequent = [], None, None
    share = texts.sparkSession.sparkContext.broadcast
    for shortest, most in ((1, 1), (2, 2), (3, longest)):
        if most < shortest or shortest > longest:
            continue
        candidates = None
        if shortest > 1:
            # Short codes are a fraction of the phrases' size, and rule out nearly all of them.
            coded = texts.mapInArrow(_phrases(shortest, most, frequent, codes_only=True), "code int, times int").groupBy("code")
            coded = coded.agg(F.sum("times").alias("times")).filter(F.col("times") >= least)
            candidates = share(tables.membership_filter(coded, "code"))
        partial = texts.mapInArrow(_phrases(shortest, most, frequent, candidates), "lang string, phrase string, code bigint, words int, times bigint")
        counts = partial.groupBy("lang", "phrase", "code", "words").agg(F.sum("times").alias("times"))
        if shortest == 1:
            counts = tables.cut_lineage(counts)
            totals = counts.groupBy("lang").agg(F.sum("times").alias("n"))
        counts = counts.filter(F.col("times") >= least)
        if shortest > 1:
            counts = tables.cut_lineage(counts)
        levels.append(counts.select("lang", "phrase", "words", "times"))
        if most < longest:
            frequent = share(tables.membership_filter(counts, "code"))
    return reduce(DataFrame.union, levels), totals


def _part(first, size):
    return F.array_join(F.slice("split", first, size), " ")


def score_phrases(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Score every phrase of two words or more by its weakest cut; see find_collocations."""
    exact = "decimal(18,0)"
    stream = counts.select(F.col("lang").alias("of"), F.col("phrase").alias("part"), F.col("times").alias("found"))
    candidates = counts.filter("words > 1").withColumn("split", F.split("phrase", " "))
    # Extensions: a phrase that is one word longer reports its count to both phrases within it.
    inner = F.explode(F.array(_part(F.lit(1), F.col("words") - 1), _part(F.lit(2), F.col("words") - 1)))
    extended = candidates.filter("words > 2").select(F.col("lang").alias("of"), inner.alias("part"), F.col("times").alias("longer"))
    extended = extended.groupBy("of", "part").agg(F.max("longer").alias("longer"))
    open_ended = (
        candidates.join(extended.hint("merge"), (F.col("lang") == F.col("of")) & (F.col("phrase") == F.col("part")), "left")
        .filter("longer is null or longer < times")
        .drop("of", "part", "longer")
    )
    cuts = open_ended.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "times", "cut", _part(F.lit(1), F.col("cut")).alias("first"), _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest")
    )
    for part, count in (("first", "l"), ("rest", "r")):
        merged = cuts.join(stream.hint("merge"), (F.col("lang") == F.col("of")) & (F.col(part) == F.col("part")))
        cuts = merged.withColumnRenamed("found", count).drop("of", "part")
    a, n, l, r = (F.col(c).cast(exact) for c in ("times", "n", "l", "r"))
    scored = cuts.join(F.broadcast(totals), "lang").withColumn("score", F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, l * r))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "times", "l", "r", "n")).alias("x"))
    return weakest.select("lang", "phrase", F.col("x.times").alias("a"), "x.l", "x.r", "x.n", "x.score")


def find_collocations(documents: DataFrame, best: int = BEST, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """The highest-scoring phrases of every language.

    documents needs lang and text; other columns are ignored. A missing language counts as `und`.
    Words are compared in lower case (A to Z) and phrases don't reach over punctuation or line ends.
    A phrase of up to `longest` words with a occurrences, cut into parts with l and r occurrences,
    scores 1000 * a * n / (l * r) among n words; its weakest cut counts. Phrases that only ever occur
    within a longer one are left out. Repeated rows count as often as they occur.

    Returns lang, rank (from 1), phrase, a, l, r, n and score.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(*count_phrases(texts, longest, least)).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= best).select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return find_collocations(read_table(spark, sf_dir, "documents"))
