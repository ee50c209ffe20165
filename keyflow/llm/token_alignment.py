"""Align the tokens of two tokenizers over the same texts, and count which of them end together.

Each task encodes whole Arrow batches with both tokenizers, turns token sizes into byte offsets by
cumulative sums per document, and joins both token tables on (document, end). Where tokens of both
end at the same byte, the text falls into groups: the smallest stretches that both can express.

Tokens that end together are suffixes of one another, so the number of different pairs is bounded by
the lengths of the tokens in the two vocabularies (well under a million pairs), however large the
corpus is. That is why their counts may be sent to every executor.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.llm import tables, textscan
from keyflow.llm.tokens import PieceIds, TokenIds
from keyflow.sources.tables import read_table
from keyflow.storage import new_run_dir

BYTE_TOKENS = "byte_bpe_50k"
PIECE_TOKENS = "piece_bpe_32k"
_LINK = np.dtype("<u4")
_REMEMBERED = 400_000
_AT_ONCE = textscan.PIECE_BYTES // 2


def _token_table(ids: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, name: str) -> pa.Table:
    """One row per token: its document within the batch, its last byte there, its id and its place."""
    nested = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
    token, document = pc.list_flatten(nested), pc.list_parent_indices(nested)
    running = pc.cumulative_sum(pc.take(pa.array(sizes), token))
    before = pc.take(pa.array(np.append(0, running.to_numpy())), pa.array(offsets[:-1]))
    end = pc.subtract(running, pc.take(before, document))
    return pa.table({"document": document, "end": end, name: token, f"{name}_place": np.arange(len(ids))})


def _group_of(count: int, cuts: np.ndarray) -> np.ndarray:
    """The group of each of `count` tokens, when groups end after the tokens at `cuts`."""
    last = np.zeros(count, np.int64)
    last[cuts] = 1
    return np.cumsum(last) - last


def _numerals(most: int) -> pa.Array:
    """The ids below `most` as decimal text, once before each kind of separator."""
    return pa.array([f"{i}{end}" for end in ",|;" for i in range(most)], pa.large_binary())


def _written(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, numerals: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All ids as decimal text in the order `a,a|b;a|b,b;`, and the place of each group's first id."""
    group_a, group_b = _group_of(len(a), cuts_a), _group_of(len(b), cuts_b)
    ends_a, ends_b = np.append(0, cuts_a + 1), np.append(0, cuts_b + 1)
    ids, mark = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
    place_a, place_b = np.arange(len(a)) + ends_b[group_a], np.arange(len(b)) + ends_a[group_b + 1]
    ids[place_a], ids[place_b] = a, b
    mark[place_a[cuts_a]], mark[place_b[cuts_b]] = 1, 2
    return numerals.take(pa.array(ids + mark * (len(numerals) // 3))), ends_a + ends_b


def _align(folder: str | None, byte_tokens: str, piece_tokens: str, digest: bool = False):
    def run(batches):
        first, second = TokenIds(byte_tokens, folder, _REMEMBERED), PieceIds(piece_tokens, folder, _REMEMBERED)
        numerals = _numerals(max(len(first.sizes), len(second.sizes)))
        for batch in textscan.pieces(batches, "text", _AT_ONCE):
            text = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            usable = pc.and_(pc.greater(pc.binary_length(text), 0), pc.invert(pc.match_substring(text, "▁")))
            spaced = pc.if_else(usable, pc.binary_join_element_wise(pa.scalar("", pa.large_string()), text, pa.scalar(" ", pa.large_string())), "")
            data, offsets = textscan.flat(spaced)
            a, a_offsets = first.encode(data, offsets)
            b, b_offsets = second.encode(data, offsets)
            left, right = _token_table(a, a_offsets, first.sizes, "a"), _token_table(b, b_offsets, second.sizes, "b")
            links = left.join(right, ["document", "end"], join_type="inner", use_threads=False).sort_by("a_place")
            cuts_a, cuts_b = links["a_place"].to_numpy(), links["b_place"].to_numpy()
            written, groups = _written(a, b, cuts_a, cuts_b, numerals)
            pairs = ((links["a"].to_numpy().astype(_LINK) << 16) | links["b"].to_numpy().astype(_LINK)).tobytes()
            of_document = np.searchsorted(links["document"].to_numpy(), np.arange(len(text) + 1))
            text_data, text_offsets = textscan.flat(written)
            ends, raw = text_offsets[groups[of_document]], text_data.tobytes()
            texts = [raw[s : max(s, e - 1)] for s, e in zip(ends[:-1], ends[1:], strict=True)]
            if digest:
                texts = [hashlib.sha256(t).hexdigest().encode() if t else t for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(a_offsets)),
                    pa.array(np.diff(b_offsets)),
                    pa.array(np.diff(of_document)),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array([pairs[4 * s : 4 * e] for s, e in zip(of_document[:-1], of_document[1:], strict=True)], pa.binary()),
                ],
                names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"],
            )

    return run


def align_tokens(
    documents: DataFrame, folder: str | None = None, byte_tokens: str = BYTE_TOKENS, piece_tokens: str = PIECE_TOKENS, digest: bool = False
) -> DataFrame:
    """Cut every text into the smallest stretches that both tokenizers can express.

    documents needs doc_id and text; other columns are ignored. Both tokenizers see the text with one
    space in front, and names of special tokens count as text. Returns doc_id, n_a and n_b (tokens),
    n_groups, groups (ids such as `a1,a2|b1;a3|b2,b3`) and links (the pair of ids that ends each
    group, as little-endian 32-bit numbers a * 65536 + b). With digest, groups holds the SHA-256 of
    its text, which is several times as long as the document. A text that is null, empty or holds
    U+2581, which the second tokenizer can't tell from a space, has no tokens. Repeated rows stay
    separate.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        _align(folder, byte_tokens, piece_tokens, digest), f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"
    )


def _partial_counts(batches):
    for batch in batches:
        pairs = np.frombuffer(b"".join(batch.column("links").to_pylist()), _LINK)
        counts = pa.table({"pair": pairs.astype(np.int64)}).group_by("pair", use_threads=False).aggregate([("pair", "count")])
        yield from counts.select(["pair", "pair_count"]).to_batches()


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids ends together in all documents: pair (a * 65536 + b) and times."""
    partial = aligned.select("links").mapInArrow(_partial_counts, "pair bigint, pair_count bigint")
    return partial.groupBy("pair").agg(F.sum("pair_count").alias("times"))


def _weigh(counts):
    def run(batches):
        pairs, times = counts.value
        best = np.zeros(1 << 16, np.int64)
        np.maximum.at(best, pairs & 0xFFFF, times)
        best = times == best[pairs & 0xFFFF]
        for batch in batches:
            links = [np.frombuffer(x, _LINK) for x in batch.column("links").to_pylist()]
            ends = np.cumsum([0, *map(len, links)])
            place = np.searchsorted(pairs, np.concatenate(links).astype(np.int64))
            total, hits = np.append(0, np.cumsum(times[place])), np.append(0, np.cumsum(best[place]))
            columns = [pa.array(np.diff(x)) for x in (ends, hits[ends], total[ends])]
            kept = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "links"]
            names = [name for name in batch.schema.names if name != "links"]
            yield pa.RecordBatch.from_arrays([*kept, *columns], names=[*names, "n_links", "n_best", "count_sum"])

    return run


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Replace links by how well they agree with the rest of the corpus.

    Adds n_links, n_best (links whose pair is the most frequent one of its second id, ties included)
    and count_sum (the pairs' counts over all links). Reads `aligned` twice, so store it first.
    """
    counted = count_links(aligned).toArrow().sort_by("pair")
    counts = aligned.sparkSession.sparkContext.broadcast((counted["pair"].to_numpy(), counted["times"].to_numpy()))
    schema = tables.extended(aligned.drop("links").schema, n_links="long", n_best="long", count_sum="long")
    return aligned.mapInArrow(_weigh(counts), schema)


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two public tokenizers agree on every document, with a digest of its groups."""
    aligned = align_tokens(read_table(spark, sf_dir, "documents"), digest=True).withColumnRenamed("groups", "groups_sha256")
    path = f"{new_run_dir(spark, 'alignment')}/links"
    aligned.write.parquet(path)
    return weigh_links(spark.read.parquet(path))
