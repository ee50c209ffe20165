"""Remove every byte that lies in a long string which also starts somewhere else.

1. Anchors. Winnowing picks positions by the text after them, and at least one in every string of
   the given length; so equal strings contain equal anchors at equal places. Only anchors that
   occur more than once matter. If even all the text around one that can lie in a common string
   occurs again, that text goes without further search.
2. Suffix order. The remaining surroundings, one of each kind, meet by anchor. Each becomes a short
   sequence of fingerprints, chosen so that every string of the given length holds at least two that
   follow each other. In the order of all suffixes, a surrounding without a neighbour that begins with
   the same two can't hold a common string, and is done.
3. The others are compared string by string at byte precision.

Strings are judged on the input, never on what is left, and never span documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from keyflow.llm import tables, textscan
from keyflow.llm.suffixes import suffix_order
from keyflow.sources.tables import read_table

LENGTH = 200
_AT_ONCE = 3_000
"""So many surroundings are hashed at once, which takes about a hundred times their own bytes."""


def _anchors(length: int):
    gram = max(4, length * 8 // 25)

    def run(batches):
        for batch in textscan.pieces(batches, "_text"):
            data, offsets = textscan.flat(batch.column("_text"))
            hashes = textscan.gram_hashes(data, gram)
            at = textscan.winnow(hashes, length - gram + 1)
            text = np.searchsorted(offsets, at, side="right") - 1
            left = np.minimum(at - offsets[text], length - gram)
            right = np.minimum(offsets[text + 1] - at, length)
            fits = (right >= gram) & (left + right >= length)
            at, text, left, right = at[fits], text[fits], left[fits], right[fits]
            around = textscan.span_hashes(data, at - left, at + right) ^ textscan.mix(left.astype(np.uint64))
            keys = np.asarray(batch.column("_key"))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(tables.signed(hashes[at])),
                    pa.array(tables.signed(around)),
                    pa.array(keys[text]),
                    pa.array((at - offsets[text]).astype(np.int32)),
                    pa.array(left.astype(np.int32)),
                    pa.array(right.astype(np.int32)),
                ],
                names=["anchor", "around", "_key", "at", "left", "right"],
            )

    return run


def _surroundings(batches):
    """The bytes around each anchor asked for."""
    for batch in textscan.pieces(batches, "_text"):
        data, offsets = textscan.flat(batch.column("_text"))
        raw = data.tobytes()
        asked = batch.column("asked")
        counts = np.asarray(asked.value_lengths())
        text = np.repeat(np.arange(batch.num_rows), counts)
        fields = {f: np.asarray(asked.flatten().field(f)) for f in ("anchor", "at", "left", "right")}
        start = offsets[text] + fields["at"] - fields["left"]
        stop = offsets[text] + fields["at"] + fields["right"]
        cut = [raw[a:b] for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(fields["anchor"]), pa.array(np.asarray(batch.column("_key"))[text]), pa.array(fields["at"]), pa.array(fields["left"]), pa.array(cut, pa.binary())],
            names=["anchor", "_key", "at", "left", "bytes"],
        )


def begin_alike(sequence: np.ndarray, least: int) -> np.ndarray:
    """Places of a sequence whose next `least` symbols also follow another place; 0 matches nothing.

    Suffixes that begin alike are neighbours in suffix order, so each is compared with the next one only.
    """
    order = suffix_order(sequence)
    padded = np.append(sequence, np.zeros(least, sequence.dtype))
    alike = np.ones(max(0, len(order) - 1), bool)
    for step in range(least):
        symbol = padded[order + step]
        alike &= (symbol[1:] == symbol[:-1]) & (symbol[1:] > 0)
    return np.union1d(order[1:][alike], order[:-1][alike])


def _share_a_stretch(column: pa.Array, anchor: np.ndarray, length: int) -> np.ndarray:
    """Which texts may have a string of `length` bytes in common with another place of the same anchor."""
    gram = max(2, length * 2 // 25)
    chosen, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first in range(0, len(column), _AT_ONCE):
        data, offsets = textscan.flat(column.slice(first, _AT_ONCE))
        hashes = textscan.gram_hashes(data, gram)
        at = textscan.winnow(hashes, (length - gram + 1) // 2)  # two windows fit into a string, so it holds two places
        text = np.searchsorted(offsets, at, side="right") - 1
        inside = at + gram <= offsets[text + 1]
        chosen.append(hashes[at[inside]])
        owners.append(first + text[inside])
    text = np.concatenate(owners)
    _, symbol, counts = np.unique(np.concatenate(chosen) ^ textscan.mix(anchor[text]), return_inverse=True, return_counts=True)
    symbol = np.where(counts[symbol] > 1, symbol + 1, 0)
    # One 0 stands for any number of symbols that occur once, and for the end of a text.
    ends = np.flatnonzero(np.diff(text)) + 1
    sequence, owner = np.insert(symbol, ends, 0), np.insert(text, ends, -1)
    needed = np.append(True, (sequence[1:] > 0) | (sequence[:-1] > 0))[: len(sequence)]
    sequence, owner = sequence[needed], owner[needed]
    shares = np.zeros(len(column), bool)
    shares[owner[begin_alike(sequence, 2)]] = True
    return shares


def _string_codes(column: pa.Array, left: np.ndarray, length: int, most_before: int) -> np.ndarray:
    """A hash of each text's string of `length` bytes that begins 0 to `most_before` bytes before its anchor; 0 if it has none there."""
    codes = np.zeros((most_before + 1, len(column)), np.uint64)
    for first in range(0, len(column), _AT_ONCE):
        data, offsets = textscan.flat(column.slice(first, _AT_ONCE))
        strings, near = textscan.gram_hashes(data, length), left[first : first + _AT_ONCE]
        for before in range(most_before + 1):
            start = offsets[:-1] + near - before
            able = np.flatnonzero((near >= before) & (start + length <= offsets[1:]))
            codes[before, first + able] = strings[start[able]]
    return codes


def _repeated_stretch(table: pa.Table, length: int) -> pa.RecordBatch:
    """For each surrounding, the stretch around its anchor that common strings cover."""
    gram = max(4, length * 8 // 25)
    anchor = np.asarray(table.column("anchor")).view(np.uint64)
    shares = _share_a_stretch(table.column("bytes").combine_chunks(), anchor, length)
    table = table.filter(pa.array(shares)).combine_chunks()
    anchor, left = np.asarray(table.column("anchor")).view(np.uint64), np.asarray(table.column("left")).astype(np.int64)
    codes = _string_codes(table.column("bytes").combine_chunks(), left, length, length - gram)
    low, high = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
    for before in range(length - gram, -1, -1):  # strings that begin so many bytes before the anchor
        able = np.flatnonzero(codes[before])
        code = codes[before, able] ^ textscan.mix(anchor[able])
        order = np.argsort(code)
        equal = code[order[1:]] == code[order[:-1]]
        again = able[np.concatenate([order[1:][equal], order[:-1][equal]])]
        low[again] = np.maximum(low[again], before)
        high[again] = length - before
    found = high > 0
    at = np.asarray(table.column("at")).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.asarray(table.column("_key"))[found]), pa.array((at - low)[found]), pa.array((at + high)[found])], names=["_key", "start", "stop"]
    )


def _compare(length: int):
    """Take complete anchor groups from a sorted partition, many at a time."""

    def run(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows < _AT_ONCE:
                continue
            table = pa.Table.from_batches(held)
            anchors = np.asarray(table.column("anchor"))
            done = int(np.searchsorted(anchors, anchors[-1]))
            if done:
                yield _repeated_stretch(table.slice(0, done), length)
                held, rows = table.slice(done).to_batches(), table.num_rows - done
        if rows:
            yield _repeated_stretch(pa.Table.from_batches(held), length)

    return run


def _remove(names: list[str], whole_characters: bool):
    def run(batches):
        for batch in textscan.pieces(batches, "_text"):
            data, offsets = textscan.flat(batch.column("_text"))
            change = np.zeros(len(data) + 1, np.int32)
            for column in ("whole", "partial"):
                spans = batch.column(column)
                text = np.repeat(np.arange(batch.num_rows), np.nan_to_num(np.asarray(spans.value_lengths().fill_null(0))).astype(np.int64))
                np.add.at(change, offsets[text] + np.asarray(spans.flatten().field("start")), 1)
                np.add.at(change, offsets[text] + np.asarray(spans.flatten().field("stop")), -1)
            gone = np.cumsum(change[:-1]) > 0
            before = np.append(0, np.cumsum(gone))
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            begins = offsets[:-1][np.diff(offsets) > 0]
            first[begins] = gone[begins]
            runs = np.append(0, np.cumsum(first))
            left = data[~gone].tobytes()
            edges = (offsets - before[offsets]).tolist()
            kept = [left[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
            if whole_characters:
                kept = [k.decode("utf-8", "ignore").encode() for k in kept]
            extra = [pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(np.diff(before[offsets])), pa.array(np.diff(runs[offsets]))]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *extra], names=[*names, "kept", "n_bytes", "n_removed", "n_spans"])

    return run


def remove_repeats(documents: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """Take out every byte covered by a string of `length` bytes that also starts anywhere else.

    documents needs doc_id and text; all columns but text are kept, and columns named like the
    new ones are replaced. Adds kept (the remaining UTF-8 bytes), n_bytes, n_removed and n_spans
    (stretches removed). A null text counts as empty. Repeated rows are copies of each other. With
    whole_characters, characters that a cut would split are dropped from kept.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    others = documents.drop("text", "_text", "_key", "whole", "partial", *added)
    text = F.coalesce(documents["text"].cast("string"), F.lit(""))
    texts = documents.select(*(documents[c] for c in others.columns), text.alias("_text"), F.xxhash64(documents["doc_id"], text).alias("_key"))

    anchors = texts.select("_key", "_text").mapInArrow(
        _anchors(length), "anchor bigint, around bigint, _key bigint, at int, left int, right int"
    )
    same, alike = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    place = F.struct("_key", "at")
    repeated = (
        anchors.withColumn("copies", F.count("*").over(alike))
        .withColumn("speaker", (F.min(place).over(alike) == place))
        .withColumn("all", F.count("*").over(same))
        .withColumn("alone", F.sum(F.when(F.col("copies") == 1, 1).otherwise(0)).over(same))
        .filter("all > 1")
    )
    whole = F.when(F.col("copies") > 1, F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("stop")))
    asked = F.when((F.col("alone") > 0) & F.col("speaker"), F.struct("anchor", "at", "left", "right"))
    by_text = tables.cut_lineage(repeated.groupBy("_key").agg(F.collect_list(whole).alias("whole"), F.collect_list(asked).alias("asked")))

    partial = (
        texts.join(by_text.filter("size(asked) > 0").select("_key", "asked"), "_key")
        .select("_key", "_text", "asked")
        .mapInArrow(_surroundings, "anchor bigint, _key bigint, at int, left int, bytes binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare(length), "_key bigint, start bigint, stop bigint")
        .groupBy("_key")
        .agg(F.collect_list(F.struct("start", "stop")).alias("partial"))
    )
    schema = tables.extended(others.schema, kept="binary", n_bytes="long", n_removed="long", n_spans="long")
    return (
        texts.join(by_text.select("_key", "whole"), "_key", "left")
        .join(partial, "_key", "left")
        .mapInArrow(_remove(others.columns, whole_characters), schema)
    )


def repeated_text_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document once strings of 200 bytes that occur twice are gone."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
