"""Pack documents, in order, into training sequences of a fixed number of tokens.

Each task lays its documents end to end and chooses where sequences end by dynamic programming. A
sequence costs its padding, plus a penalty if it ends inside a document: a small one at a sentence
end, a larger one inside a sentence. The cheapest way to reach a cut comes from the cheapest start in the
last `size` tokens, which a monotone queue yields in constant time. A start that leaves the queue
goes on as a full sequence that ends inside a sentence, so stretches without boundaries are no
special case.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.llm import tables, textscan
from keyflow.llm.tokens import TokenIds
from keyflow.sources.tables import read_table

SIZE = 1024
SENTENCE_CUT = 4
WORD_CUT = 32
END_OF_DOCUMENT = 0
_STRETCH = 1 << 20


def choose_cuts(places: list[int], penalties: list[int], end: int, last: bool, size: int = SIZE, word_cut: int = WORD_CUT) -> list[int]:
    """Ends of the sequences that cover tokens 0 to `end`, at least total cost.

    places are the possible cuts in ascending order, each with its penalty. Unless this is the
    last stretch, the rest after the final cut (under one sequence) is left to the next one. In
    the last stretch, the rest is either padded or cut into powers of two, which need no padding.
    """
    position, keys, parents = [0], [0], [-1]  # a state's key: its cost plus its position
    queue = deque([0])
    for place, penalty in zip([*places, end], [*penalties, None], strict=True):
        while position[queue[0]] + size < place:
            start = queue.popleft()
            key = keys[start] + size + word_cut
            while queue and keys[queue[-1]] >= key:
                queue.pop()
            queue.append(len(position))
            position.append(position[start] + size)
            keys.append(key)
            parents.append(start)
        if penalty is not None:
            start = queue[0]
            key = keys[start] + size + penalty
            while queue and keys[queue[-1]] >= key:
                queue.pop()
            queue.append(len(position))
            position.append(place)
            keys.append(key)
            parents.append(start)
    if last:
        rest = {s: end - position[s] for s in queue}
        split = {s: (r.bit_count() - 1) * word_cut for s, r in rest.items()}
        state = min(queue, key=lambda s: keys[s] - position[s] + min(size - rest[s], split[s]) if rest[s] else keys[s] - position[s])
        cuts = [end] if rest[state] else []
        if rest[state] and split[state] < size - rest[state]:
            cuts, place = [], position[state]
            for bit in reversed(range(rest[state].bit_length())):
                if rest[state] >> bit & 1:
                    place += 1 << bit
                    cuts.insert(0, place)
    else:
        state, cuts = queue[0], []
    while state > 0:
        cuts.append(position[state])
        state = parents[state]
    return cuts[::-1]


def _pack(size: int, tokenizer: str, folder: str | None):
    def run(batches):
        ids = TokenIds(tokenizer, folder)
        count = max(ids.tokens.values()) + 1
        ends_sentence, starts_apart = np.zeros(count, bool), np.zeros(count, bool)
        for token, number in ids.tokens.items():
            ends_sentence[number] = token[-1:] in (b".", b"!", b"?", b"\n")
            starts_apart[number] = token[:1] in (b" ", b"\n")
        numbers = tables.row_numbers()
        texts: list[tuple[object, int, np.ndarray]] = []  # document, tokens already packed, the rest
        held = 0

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal texts, held
            stream = np.concatenate([rest for _, _, rest in texts])
            sentence = ends_sentence[stream[:-1]] & starts_apart[stream[1:]]
            cost = np.full(len(stream) + 1, -1, np.int8)
            cost[1:-1][sentence] = SENTENCE_CUT
            begins = np.cumsum([0] + [len(rest) for _, _, rest in texts])
            cost[begins[1:]] = 0
            places = np.flatnonzero(cost >= 0)
            cuts = choose_cuts(places.tolist(), cost[places].tolist(), len(stream), last, size)
            done = cuts[-1] if cuts else 0
            edges = np.union1d(begins[begins <= done], np.array([0, *cuts]))
            starts, stops = edges[:-1], edges[1:]
            text = np.searchsorted(begins, starts, side="right") - 1
            window = np.searchsorted(cuts, starts, side="right")
            before = np.array([packed for _, packed, _ in texts], np.int64)
            total = before + np.diff(begins)
            sequence = np.array([next(numbers) for _ in cuts], np.int64)
            data = stream[:done].tobytes()
            rows = pa.RecordBatch.from_arrays(
                [
                    pa.array([texts[t][0] for t in text], id_type),
                    pa.array(starts - begins[text] + before[text]),
                    pa.array(stops - starts),
                    pa.array(total[text]),
                    pa.array(sequence[window]),
                    pa.array(starts - np.array([0, *cuts])[window]),
                    pa.array([data[4 * a : 4 * b] for a, b in zip(starts, stops, strict=True)], pa.binary()),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"],
            )
            left = int(np.searchsorted(begins, done, side="right")) - 1
            texts = [
                (doc, packed + max(0, done - begin), rest[max(0, done - begin) :])
                for (doc, packed, rest), begin in zip(texts[left:], begins[left:-1].tolist(), strict=True)
            ]
            held = len(stream) - done
            return rows

        id_type = None
        for batch in textscan.pieces(batches, "text"):
            id_type = batch.schema.field("doc_id").type
            encoded, offsets = ids.encode(*textscan.flat(batch.column("text")))
            encoded = np.insert(encoded, offsets[1:], END_OF_DOCUMENT)
            offsets = offsets + np.arange(len(offsets))
            docs = batch.column("doc_id").to_pylist()
            texts += [(doc, 0, encoded[a:b]) for doc, a, b in zip(docs, offsets[:-1], offsets[1:], strict=True)]
            held += len(encoded)
            if held > _STRETCH:
                yield packed(last=False)
        if texts:
            yield packed(last=True)

    return run


def pack_documents(documents: DataFrame, size: int = SIZE, tokenizer: str = "byte_bpe_50k", folder: str | None = None) -> DataFrame:
    """One row per piece of a document: where it begins and ends, and its place in which sequence.

    Each document's tokens are followed by one id 0; a null or empty text has only that. Every
    token lies in exactly one piece. Documents keep the order in which each task reads them, and
    repeated rows are packed as often as they occur. documents needs doc_id and text.

    Returns doc_id, start (tokens of the document before the piece), length, doc_tokens,
    sequence_id, offset (in the sequence) and tokens (little-endian unsigned 32-bit ids).
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        _pack(size, tokenizer, folder),
        f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary",
    )


def packed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of every piece's ids."""
    return pack_documents(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
