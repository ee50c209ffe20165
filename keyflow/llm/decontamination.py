"""Find benchmark passages in training documents by winnowed fingerprints.

Words are hashed, and of every `window - gram + 1` consecutive k-grams the one with the smallest
hash is kept, in documents and benchmark items alike. Two texts that share `window` consecutive
words therefore share a kept fingerprint. Fingerprints are joined, and each hit is extended word by
word to see whether the shared stretch really reaches a whole window.

Documents meet the benchmark behind a bitmap of constant size, so almost only real hits are
shuffled. Items shorter than a window count as one window of their own length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.llm import tables, textscan
from keyflow.sources.tables import read_table

WINDOW = 10
GRAM = 5

_HIT = "array<struct<code: bigint, span: int, at: int, around: array<bigint>>>"


def _context(codes: np.ndarray, offsets: np.ndarray, text: np.ndarray, at: np.ndarray, width: int, blank: int) -> np.ndarray:
    """The codes around each position, `width` to either side of a gram; `blank` beyond the text."""
    place = at[:, None] + np.arange(-width, GRAM + width)
    inside = (place >= offsets[text][:, None]) & (place < offsets[text + 1][:, None])
    return np.where(inside, codes[np.clip(place, 0, max(len(codes) - 1, 0))], np.uint64(blank))


def _fingerprints(words: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code, word position and text of the winnowed k-grams that lie within one text."""
    grams = textscan.gram_hashes(words, GRAM)
    at = textscan.winnow(grams, window - GRAM + 1)
    text = np.searchsorted(offsets, at, side="right") - 1
    return grams, at, text


def _scan(id_column: str, window: int, item_side: bool, bitmap=None, short_lengths: tuple[int, ...] = ()):
    """A function for mapInArrow: one row per text with its word count and its fingerprints."""
    width = window - GRAM
    blank = 1 if item_side else 0  # texts never agree beyond their ends

    def run(batches):
        numbers = tables.row_numbers()
        held = bitmap.value if bitmap is not None else None
        for batch in textscan.pieces(batches, "text"):
            data, offsets = textscan.flat(batch.column("text"))
            data = textscan.lower(data)
            starts, ends, offsets = textscan.word_spans(data, offsets, textscan.PLAIN_WORD)
            words = textscan.span_hashes(data, starts, ends)
            counts = np.diff(offsets)
            found = []
            grams, at, text = _fingerprints(words, offsets, window)
            # A window that begins in one text can end in the next: each long text also needs its own choice.
            fits = at + GRAM <= offsets[text + 1]
            code = grams[at]
            keep = fits & (counts[text] >= window)
            if held is not None:
                keep &= tables.may_hold(held, code)
            at, text, code = at[keep], text[keep], code[keep]
            found.append((code, np.full(len(at), GRAM), at, text, _context(words, offsets, text, at, width, blank)))
            for n in range(1, window) if item_side else short_lengths:
                if item_side:
                    text = np.flatnonzero(counts == n)
                    at = offsets[text]
                    code = textscan.gram_hashes(words, n)[at]
                else:
                    code = textscan.gram_hashes(words, n)
                    at = np.flatnonzero(tables.may_hold(held, code))
                    text = np.searchsorted(offsets, at, side="right") - 1
                    keep = at + n <= offsets[text + 1]
                    at, text = at[keep], text[keep]
                    code = code[at]
                none = np.zeros((len(at), GRAM + 2 * width), np.uint64)
                found.append((code, np.full(len(at), -n), at, text, none))
            code, span, at, text, around = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(text, kind="stable")
            code, span, at, text, around = (x[order] for x in (code, span, at, text, around))
            hits = pa.StructArray.from_arrays(
                [
                    pa.array(tables.signed(code)),
                    pa.array(span.astype(np.int32)),
                    pa.array((at - offsets[text]).astype(np.int32)),
                    tables.lists(pa.array(tables.signed(np.ascontiguousarray(around).ravel())), np.full(len(at), around.shape[1])),
                ],
                names=["code", "span", "at", "around"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    tables.numbered(batch.num_rows, numbers),
                    batch.column(id_column),
                    pa.array(counts.astype(np.int64)),
                    tables.lists(hits, np.bincount(text, minlength=batch.num_rows)),
                ],
                names=["row", id_column, "n_words", "hits"],
            )

    return run


def _matching_stretch(batches):
    """Extend each joined fingerprint to both sides as far as document and item agree."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        mine, theirs = (np.asarray(batch.column(c).flatten()).reshape(n, -1) for c in ("around", "item_around"))
        span = np.asarray(batch.column("span"))
        width = (mine.shape[1] - GRAM) // 2
        same = mine == theirs
        left = np.where(span > 0, np.cumprod(same[:, :width][:, ::-1], axis=1).sum(axis=1), 0)
        right = np.where(span > 0, np.cumprod(same[:, width + GRAM :], axis=1).sum(axis=1), 0)
        at, size = np.asarray(batch.column("at")), np.abs(span)
        whole = (span < 0) | (left + size + right >= width + GRAM)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array((at - left).astype(np.int32)), pa.array((at + size + right).astype(np.int32)), batch.column("item_id")],
            names=["row", "start", "stop", "item_id"],
        ).filter(pa.array(whole))


def find_benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: its words, the words that lie in benchmark windows, and the items.

    documents needs doc_id and text, benchmark item_id and text; other columns are ignored.
    Returns doc_id, n_words, n_hit, item_ids (sorted strings) and hit_spans (start and end word of
    each stretch, in order, without overlaps). Texts that are null or have no words share nothing;
    repeated rows are each answered; items without an id still count as hits, but aren't listed.
    An empty benchmark hits nothing.
    """
    if window <= GRAM:
        raise ValueError(f"window must exceed {GRAM} words")
    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType.simpleString()
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = (
        items.mapInArrow(_scan("item_id", window, True), f"row bigint, item_id string, n_words bigint, hits {_HIT}")
        .select("item_id", F.explode("hits").alias("hit"))
        .select("item_id", "hit.code", "hit.span", F.col("hit.around").alias("item_around"))
        .distinct()
    )
    items = tables.cut_lineage(items)
    lengths = tuple(sorted(-r.span for r in items.filter("span < 0").select("span").distinct().collect()))
    bitmap = spark.sparkContext.broadcast(tables.membership_filter(items, "code"))

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    scanned = tables.cut_lineage(
        texts.mapInArrow(_scan("doc_id", window, False, bitmap, lengths), f"row bigint, doc_id {id_type}, n_words bigint, hits {_HIT}")
    )
    joined = (
        scanned.select("row", F.explode("hits").alias("hit"))
        .select("row", "hit.*")
        .join(items, ["code", "span"])
        .select("row", "span", "at", "around", "item_around", "item_id")
    )
    stretches = joined.mapInArrow(_matching_stretch, "row bigint, start int, stop int, item_id string")
    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "stop"))),
        F.expr("cast(array() as array<struct<start: int, stop: int>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).stop >= s.start),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(F.struct(F.try_element_at(done, F.lit(-1)).start.alias("start"), F.greatest(F.try_element_at(done, F.lit(-1)).stop, s.stop).alias("stop"))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    per_document = stretches.groupBy("row").agg(merged.alias("hit_spans"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return (
        scanned.select("row", "doc_id", "n_words")
        .join(per_document, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce(F.aggregate("hit_spans", F.lit(0), lambda n, s: n + s.stop - s.start), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.expr("cast(array() as array<string>)")).alias("item_ids"),
            F.coalesce("hit_spans", F.expr("cast(array() as array<struct<start: int, stop: int>>)")).alias("hit_spans"),
        )
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents contain passages of which benchmark items, over all documents."""
    found = find_benchmark_overlap(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
