"""Score texts with a hidden Markov language model trained on the corpus itself.

A word's probability is that of its class, given the hidden state, times that of the word within
its class. Frequent words are classes of their own; the others are classed by their endings, so the
model stays small however large the vocabulary grows. Words are counted over all training
documents. Hidden states are trained by Baum-Welch on all of them, in stretches of some hundred
words: every task adds up expected counts, Spark sums them, and the next round starts from the new
model. The forward recursion then gives the exact likelihood of every whole text.

Words without a count, and the end of a text, are classes too. An unknown word has the same small
probability in every state, that of a word counted zero times.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.llm import tables, textscan
from keyflow.sources.tables import read_table
from keyflow.storage import new_run_dir

STATES = 8
ROUNDS = 4
FREQUENT = 3000
ENDINGS = 1000
_UNKNOWN, _END = 0, 1
_FIRST_ENDING = 2
_CHUNK_CHARACTERS = 12_000_000
_TOKENS_AT_ONCE = 400_000
_STRETCH = 256


def _spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every word, and the offsets of the texts."""
    data, offsets = textscan.flat(column)
    data = textscan.lower(data)
    starts, ends, offsets = textscan.word_spans(data, offsets, textscan.SPACED_WORD)
    ending = textscan.span_hashes(data, np.maximum(starts, ends - 3), ends) % np.uint64(ENDINGS)
    return tables.signed(textscan.span_hashes(data, starts, ends)), ending.astype(np.int64) + _FIRST_ENDING, offsets


def _vocabulary(batches):
    """Distinct words of each chunk with their number in training texts."""
    for batch in textscan.pieces(batches, "text", 4 * textscan.PIECE_BYTES):
        words, ending, offsets = _spans(batch.column("text"))
        chunk = np.repeat(np.asarray(batch.column("chunk")), np.diff(offsets))
        counted = np.repeat(~np.asarray(batch.column("held_out")), np.diff(offsets))
        order = np.lexsort((words, chunk))
        words, chunk = words[order], chunk[order]
        first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (chunk[1:] != chunk[:-1]))[: len(words)])
        if len(first):
            count = np.add.reduceat(counted[order].astype(np.int64), first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk[first]), pa.array(words[first]), pa.array(ending[order][first]), pa.array(count)], names=["chunk", "word", "class", "n"]
            )


def _encode(texts: pa.Table, words: pa.Table) -> pa.Table:
    """Turn the texts of a chunk into sequences of word classes, and add up the logarithms of word counts."""
    known, count, kind = (words.column(c).to_numpy() for c in ("word", "total", "class"))
    order = np.argsort(known)
    known, logs, kind = known[order], np.log10(count[order] + 1.0), np.where(count > 0, kind, _UNKNOWN)[order]
    out = []
    for batch in textscan.pieces(iter(texts.to_batches()), "text"):
        codes, _, offsets = _spans(batch.column("text"))
        place = np.searchsorted(known, codes)
        classes = np.insert(kind[place] if len(codes) else np.zeros(0, np.int64), offsets[1:], _END).astype(np.uint16)
        total = np.append(0, np.cumsum(logs[place])) if len(codes) else np.zeros(1)
        unknown = np.append(0, np.cumsum(kind[place] == _UNKNOWN)) if len(codes) else np.zeros(1, np.int64)
        ends = 2 * (offsets + np.arange(len(offsets)))
        raw = classes.tobytes()
        out.append(
            pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array(np.diff(offsets)),
                    pa.array(np.diff(offsets) - np.diff(unknown[offsets])),
                    pa.array(np.diff(total[offsets])),
                    pa.array([raw[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                ],
                names=["doc_id", "held_out", "n_words", "n_known", "log_counts", "classes"],
            )
        )
    return pa.Table.from_batches(out)


@dataclass
class HiddenMarkov:
    """Start, transition and class probabilities of the hidden states."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray  # one row per class


class _Together:
    """Many sequences side by side: at each time, those that are still running, the longest first."""

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(s) for s in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        lengths = lengths[self.order]
        self.running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        self.begin = np.append(0, np.cumsum(self.running))
        rank = np.repeat(np.arange(len(lengths)), lengths)
        time = np.arange(len(rank)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.classes = np.zeros(len(rank), np.int64)
        self.classes[self.begin[time] + rank] = np.concatenate([sequences[i] for i in self.order])
        self.rank = np.arange(len(rank)) - np.repeat(self.begin[:-1], self.running)

    def forward(self, model: HiddenMarkov) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scaled forward probabilities, the scales, and the class probabilities they used."""
        emit = model.emit[self.classes]
        alpha, scale = np.empty_like(emit), np.empty(len(emit))
        before = np.broadcast_to(model.start, (self.running[0], len(model.start)))
        for a, b in zip(self.begin[:-1].tolist(), self.begin[1:].tolist(), strict=True):
            now = before[: b - a] * emit[a:b]
            s = now.sum(axis=1)
            now /= s[:, None]
            alpha[a:b], scale[a:b] = now, s
            before = now @ model.step
        return alpha, scale, emit

    def log_likelihood(self, model: HiddenMarkov) -> np.ndarray:
        """log10 of the probability of each sequence, in the order given."""
        _, scale, _ = self.forward(model)
        result = np.empty(len(self.order))
        result[self.order] = np.bincount(self.rank, np.log10(scale), minlength=len(self.order))
        return result

    def expected_counts(self, model: HiddenMarkov, opens: np.ndarray | None = None) -> np.ndarray:
        """How often each state starts, follows another and emits a class, in one flat array.

        Where `opens` is false, a sequence goes on from another's last token: its own first token is
        that one again, which counts only as the origin of a transition.
        """
        alpha, scale, emit = self.forward(model)
        ahead = np.empty_like(alpha)  # emission times backward probability, scaled
        after = np.ones((0, alpha.shape[1]))
        gamma = np.empty_like(alpha)
        for a, b in zip(self.begin[-2::-1].tolist(), self.begin[:0:-1].tolist(), strict=True):
            beta = np.ones((b - a, alpha.shape[1]))
            beta[: len(after)] = after @ model.step.T
            gamma[a:b] = alpha[a:b] * beta
            ahead[a:b] = after = emit[a:b] * beta / scale[a:b, None]
        if opens is not None:
            gamma[: self.running[0]] *= opens[self.order][:, None]
        later = np.arange(self.begin[1], len(alpha))
        earlier = later - np.repeat(self.running[:-1], self.running[1:])
        steps = model.step * (alpha[earlier].T @ ahead[later])
        emitted = np.stack([np.bincount(self.classes, g, minlength=len(model.emit)) for g in gamma.T], axis=1)
        return np.concatenate([gamma[: self.running[0]].sum(axis=0), steps.ravel(), emitted.ravel()])


def _groups(batches):
    """Batches of sequences with a bounded number of tokens, or one longer sequence."""
    for batch in textscan.pieces(batches, "classes", 2 * _TOKENS_AT_ONCE):
        yield batch, [np.frombuffer(c, np.uint16).astype(np.int64) for c in batch.column("classes").to_pylist()]


def _stretches(sequences: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Cut sequences so that each stretch begins with the last token of the one before, and mark those that open a sequence."""
    starts = [range(0, max(1, len(s) - 1), _STRETCH) for s in sequences]
    cut = [s[i : i + _STRETCH + 1] for s, at in zip(sequences, starts, strict=True) for i in at]
    return cut, np.array([i == 0 for at in starts for i in at], bool)


def _count(shared):
    """Expected counts over stretches of all sequences; equal lengths let many be read side by side."""

    def run(batches):
        total = None
        for _, sequences in _groups(batches):
            stretches, opens = _stretches(sequences)
            counts = _Together(stretches).expected_counts(shared.value, opens)
            total = counts if total is None else total + counts
        if total is not None:
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])

    return run


def _likelihood(shared):
    def run(batches):
        for batch, sequences in _groups(batches):
            model, log_sizes = shared.value
            within = np.array([log_sizes[s].sum() for s in sequences])
            found = _Together(sequences).log_likelihood(model) - within
            kept = [batch.column(c) for c in ("doc_id", "held_out", "n_words", "n_known", "log_counts")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found)], names=["doc_id", "held_out", "n_words", "n_known", "log_counts", "hidden"])

    return run


def train(sequences: DataFrame, shares: np.ndarray, unknown: float, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkov:
    """Fit the hidden states to the class sequences; shares are the classes' shares of all training tokens."""
    rng = np.random.default_rng(1)

    def complete(emit: np.ndarray) -> np.ndarray:
        emit = emit + 20 * shares[:, None]  # every state can emit every class
        emit[_UNKNOWN] = 0
        emit *= (1 - unknown) / np.maximum(emit.sum(axis=0), 1e-300)
        emit[_UNKNOWN] = unknown
        return emit

    step = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    model = HiddenMarkov(np.full(states, 1 / states), step, complete(1e6 * shares[:, None] * np.exp(0.5 * rng.standard_normal((len(shares), states)))))
    context = sequences.sparkSession.sparkContext
    for _ in range(rounds):
        counts = np.zeros(states + states**2 + len(shares) * states)
        rows = sequences.select("classes").mapInArrow(_count(context.broadcast(model)), "slot bigint, n double").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        counts[rows.column("slot").to_numpy()] = rows.column("n").to_numpy()
        start, step, emit = np.split(counts, [states, states + states**2])
        step = step.reshape(states, states) + 1 / states
        model = HiddenMarkov((start + 1 / states) / (start.sum() + 1), step / step.sum(axis=1, keepdims=True), complete(emit.reshape(-1, states)))
    return model


def score_texts(documents: DataFrame, held_out) -> DataFrame:
    """Train on the documents for which the condition held_out is false, and score them all.

    documents needs doc_id and text. A null text is an empty one, which still has its end; a null
    condition counts as false. Returns doc_id, held_out, n_tokens, n_known (counted in training),
    train_tokens, base_score (each word by its own smoothed frequency) and score (the model), both
    as log10 of the probability of the whole text.
    """
    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = texts.agg(F.sum(F.length("text")).alias("characters"), F.sum(F.when(~F.col("held_out"), 1)).alias("ends")).first()
    chunks, ends = 1 + (size.characters or 0) // _CHUNK_CHARACTERS, size.ends or 0
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))

    vocabulary = "chunk bigint, word bigint, class bigint, n bigint"
    words = texts.withColumn("chunk", F.lit(0).cast("long")).mapInArrow(_vocabulary, vocabulary)
    totals = tables.cut_lineage(words.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("total")).filter("total > 0"))
    frequent = totals.orderBy(F.desc("total"), "word").limit(FREQUENT).select("word").collect()
    own = spark.createDataFrame([(r.word, i + _FIRST_ENDING + ENDINGS) for i, r in enumerate(frequent)], "word bigint, own int")
    totals = totals.join(F.broadcast(own), "word", "left").select("word", F.coalesce("own", "class").alias("class"), "total")

    by_class = totals.groupBy("class").agg(F.sum("total").alias("n"), F.count("*").alias("words")).collect()
    tokens, sizes = np.zeros(_FIRST_ENDING + ENDINGS + FREQUENT), np.ones(_FIRST_ENDING + ENDINGS + FREQUENT)
    for r in by_class:
        tokens[r["class"]], sizes[r["class"]] = r.n, r.n + r.words
    tokens[_END], sizes[_END] = ends, ends + 1
    n_train, n_distinct = int(tokens.sum()), sum(r.words for r in by_class) + (ends > 0)
    unit = n_train + n_distinct + 1

    texts = texts.repartition("chunk")
    words = texts.mapInArrow(_vocabulary, vocabulary)
    found = words.select("chunk", "word").join(totals, "word", "left").select("chunk", "word", F.coalesce("class", F.lit(0)).alias("class"), F.coalesce("total", F.lit(0)).alias("total"))
    path = f"{new_run_dir(spark, 'language-model')}/sequences"
    texts.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        _encode, f"doc_id {id_type}, held_out boolean, n_words bigint, n_known bigint, log_counts double, classes binary"
    ).write.parquet(path)
    sequences = spark.read.parquet(path)

    model = train(sequences.filter("not held_out"), tokens / max(1, n_train), 1 / unit)
    shared = spark.sparkContext.broadcast((model, np.log10(sizes)))
    end = float(np.log10(ends + 1))
    return sequences.mapInArrow(
        _likelihood(shared), f"doc_id {id_type}, held_out boolean, n_words bigint, n_known bigint, log_counts double, hidden double"
    ).select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("log_counts") + end - (F.col("n_words") + 1) * float(np.log10(unit))).alias("base_score"),
        (F.col("log_counts") + end + F.col("hidden")).alias("score"),
    )


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them."""
    documents = read_table(spark, sf_dir, "documents")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
