"""Predict how toxic documents are with an ordinal regression over the words they contain.

Severity has ordered grades. A cumulative-link model gives P(grade > k) = sigmoid(score - cut[k]),
with one set of word weights for all grades and ascending cuts. Features are words and the
beginnings of words, which also recognise inflected forms. Long texts hold more different words, so
a text is read in overlapping windows of equal size and is as toxic as its worst one; chance finds
don't add up over its length. The model is fitted on the worst windows of a bounded sample of
labelled documents and applied to all windows of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.llm import tables, textscan
from keyflow.sources.tables import read_table

SAMPLE = 4000
"""At most so many labelled documents of either class are used for fitting."""
GRADES = 3
_BUCKETS = 1 << 20
_FEATURES = 1500
_PREFIXES = (4, 5)
_STEP = 128
"""Words from one window to the next; a window has twice as many."""


@dataclass
class Severity:
    """Weights of the telling features, by bucket, and the cuts between grades."""

    slots: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score and k."""
        return 1 / (1 + np.exp(np.clip(self.cuts - score[:, None], -50, 50)))


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window and bucket of every word and word beginning, and the number of windows before each text (one more entry than texts)."""
    data, offsets = textscan.flat(batch.column("text"))
    data = textscan.lower(data)
    starts, ends, offsets = textscan.word_spans(data, offsets, textscan.PLAIN_WORD)
    counts = np.diff(offsets)
    windows = np.maximum(1, -(-counts // _STEP) - 1)
    first = np.append(0, np.cumsum(windows))
    step = (np.arange(len(starts)) - np.repeat(offsets[:-1], counts)) // _STEP
    begin, last = np.repeat(first[:-1], counts), np.repeat(windows - 1, counts)
    # Each step lies in the window that begins with it and in the one before.
    later, earlier = begin + np.minimum(step, last), begin + np.maximum(step - 1, 0)
    hashes, owners, others = [textscan.span_hashes(data, starts, ends)], [later], [earlier]
    for n in _PREFIXES:
        long = ends - starts > n
        hashes.append(textscan.span_hashes(data, starts[long], starts[long] + n) ^ np.uint64(n))
        owners.append(later[long])
        others.append(earlier[long])
    bucket = (np.concatenate(hashes) % np.uint64(_BUCKETS)).astype(np.int64)
    later, earlier = np.concatenate(owners), np.concatenate(others)
    twice = later != earlier
    return np.concatenate([later, earlier[twice]]), np.concatenate([bucket, bucket[twice]]), first


def _document_counts(batches):
    """In how many toxic and other documents each bucket occurs; bucket -1 counts the documents."""
    for batch in textscan.pieces(batches, "text"):
        window, bucket, first = _features(batch)
        text = np.searchsorted(first, window, side="right") - 1
        pairs = np.unique(text * _BUCKETS + bucket)
        toxic = np.asarray(batch.column("toxic")).astype(np.int64)
        found = np.concatenate([toxic * (_BUCKETS + 1), toxic[pairs // _BUCKETS] * (_BUCKETS + 1) + pairs % _BUCKETS + 1])
        found, times = np.unique(found, return_counts=True)
        is_toxic = found > _BUCKETS
        columns = [found % (_BUCKETS + 1) - 1, np.where(is_toxic, 0, times), np.where(is_toxic, times, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["bucket", "clean", "toxic"])


def _telling_features(slots, lifts):
    """One bit per telling feature, for the window of each text that holds the most telling ones."""

    def run(batches):
        slot_of, lift = slots.value, lifts
        for batch in textscan.pieces(batches, "text"):
            window, bucket, first = _features(batch)
            slot = slot_of[bucket]
            pairs = np.unique(window[slot >= 0] * len(lift) + slot[slot >= 0])
            ends = np.searchsorted(pairs, first * len(lift))
            rows = np.zeros((batch.num_rows, len(lift)), np.uint8)
            for row, a, b in zip(rows, ends[:-1], ends[1:], strict=True):
                if a < b:
                    at, slot = pairs[a:b] // len(lift) - pairs[a] // len(lift), pairs[a:b] % len(lift)
                    row[slot[at == np.bincount(at, lift[slot]).argmax()]] = 1
            bits = [r.tobytes() for r in np.packbits(rows, axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(bits, pa.binary())], names=["toxic", "bits"])

    return run


def fit_cumulative_link(x: np.ndarray, grade: np.ndarray, grades: int, steps: int = 400, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending cuts that make the grades most likely, by gradient ascent with momentum."""
    above = (grade[:, None] > np.arange(grades - 1)).astype(np.float32)
    weights = np.zeros(x.shape[1], np.float32)
    parameters = np.concatenate([weights, [0.0], np.zeros(grades - 2)]).astype(np.float32)
    moment, scale = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, first, gaps = parameters[: x.shape[1]], parameters[x.shape[1]], parameters[x.shape[1] + 1 :]
        cuts = first + np.append(0, np.cumsum(np.exp(gaps)))
        p = 1 / (1 + np.exp(np.clip(cuts - (x @ weights)[:, None], -50, 50)))
        # Likelihood of the observed grade: P(> grade - 1) - P(> grade).
        upper = np.concatenate([np.ones((len(p), 1)), p], axis=1)[np.arange(len(p)), grade]
        lower = np.concatenate([p, np.zeros((len(p), 1))], axis=1)[np.arange(len(p)), grade]
        slope = p * (1 - p) / np.maximum(upper - lower, 1e-9)[:, None]
        at = np.arange(grades - 1)
        d = slope * ((at == grade[:, None] - 1).astype(float) - (at == grade[:, None]))
        by_cut = -d.mean(axis=0)
        gradient = np.concatenate(
            [x.T @ d.sum(axis=1).astype(np.float32) / len(x) - decay * weights, [by_cut.sum()], [by_cut[k + 1 :].sum() * np.exp(g) for k, g in enumerate(gaps)]]
        )
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        parameters += 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return parameters[: x.shape[1]], parameters[x.shape[1]] + np.append(0, np.cumsum(np.exp(parameters[x.shape[1] + 1 :])))


def fit_severity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Severity:
    """Fit the model on at most `sample` toxic and `sample` other labelled documents.

    labels needs doc_id and toxic (0 or 1; null is ignored). Toxic documents with more telling
    words than most get the highest grade. Without toxic examples everything counts as clean.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = known.filter("toxic = 1").orderBy(*order).limit(sample).union(known.filter("toxic = 0").orderBy(*order).limit(sample))
    examples = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    counts = examples.mapInArrow(_document_counts, "bucket bigint, clean bigint, toxic bigint").groupBy("bucket")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("bucket < 0 or toxic >= 3").toArrow().sort_by("bucket")
    bucket, clean, toxic = (np.asarray(counts.column(c)) for c in ("bucket", "clean", "toxic"))
    slots = np.full(_BUCKETS, -1, np.int32)
    if not len(bucket) or not toxic[0]:
        return Severity(slots, np.zeros(0, np.float32), np.full(GRADES - 1, 50.0))
    lift = np.log((toxic + 0.1) / toxic[0]) - np.log((clean + 0.1) / max(1, clean[0]))
    telling = np.flatnonzero((bucket >= 0) & (lift > np.log(5)))
    telling = telling[np.argsort(-toxic[telling] * lift[telling], kind="stable")[:_FEATURES]]
    slots[bucket[telling]] = np.arange(len(telling))
    if not len(telling):
        return Severity(slots, np.zeros(0, np.float32), np.full(GRADES - 1, 50.0))
    shared = documents.sparkSession.sparkContext.broadcast(slots)
    rows = examples.mapInArrow(_telling_features(shared, lift[telling]), "toxic int, bits binary").toArrow().sort_by([("toxic", "ascending"), ("bits", "ascending")])
    toxic = np.asarray(rows.column("toxic")).astype(bool)
    bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint8).reshape(len(toxic), -1)
    x = np.unpackbits(bits, axis=1, count=len(telling)).astype(np.float32)
    many = x.sum(axis=1)
    grade = np.where(toxic, 1 + (many > np.median(many[toxic])), 0)
    weights, cuts = fit_cumulative_link(x, grade, GRADES)
    return Severity(slots, weights, cuts)


def score_severity(documents: DataFrame, model: Severity) -> DataFrame:
    """Add severity (the expected grade, 0 to 2) and toxicity (the probability of any grade above 0).

    Every other column is kept. A null or empty text scores like one without telling words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        m = shared.value
        for batch in textscan.pieces(batches, "_text"):
            window, bucket, first = _features(pa.RecordBatch.from_arrays([batch.column("_text")], names=["text"]))
            slot = m.slots[bucket]
            pairs = np.unique(window[slot >= 0] * max(1, len(m.weights)) + slot[slot >= 0])
            score = np.zeros(first[-1])
            if len(pairs):
                score += np.bincount(pairs // len(m.weights), m.weights[pairs % len(m.weights)], minlength=first[-1])
            above = m.above(np.maximum.reduceat(score, first[:-1]))
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(above.sum(axis=1)), pa.array(above[:, 0])], names=names)

    kept = documents.drop("severity", "toxicity")
    names = [*kept.columns, "severity", "toxicity"]
    schema = tables.extended(kept.schema, severity="double", toxicity="double")
    return kept.withColumn("_text", F.col("text").cast("string")).mapInArrow(run, schema)


def document_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is too toxic to train on."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_severity(documents, read_table(spark, sf_dir, "labels"))
    return score_severity(documents.select("doc_id", "text"), model).select(
        "doc_id", "severity", "toxicity", F.round("severity").cast("int").alias("grade"), (F.col("toxicity") >= 0.5).alias("rejected")
    )
