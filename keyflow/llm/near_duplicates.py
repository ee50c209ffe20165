"""Group documents whose sets of word n-grams are nearly equal, without losing a link.

1. Meetings. Two sets within the threshold differ in at most D elements, where D follows from
   their size band. The hash range is cut into more than D parts, so both sets agree on a whole
   part. Sets that share such a part meet; meetings of the same sets are held once.
2. Bitmaps. In tiles of a meeting only sizes and bitmaps are compared, whose differing bits bound
   the overlap from above. A bitmap grows with its set, so a common passage doesn't bring unrelated
   documents together, whatever their length.
3. Arrays. The sorted hash arrays of sets that may be similar are intersected exactly, again in tiles.
4. Links that join groups are kept, at most one per document and tile, and components follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from keyflow.llm import tables, textscan
from keyflow.llm.components import Groups, components
from keyflow.sources.tables import read_table

PERCENT = 85
SHINGLE = 4
BLOCK = 1024
_BITMAP_WORDS = 8


def _bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First size of each band, most differences with a smaller set of that band, and parts to cut into."""
    first = [1]
    while first[-1] < 1 << 40:
        first.append(first[-1] * 100 // percent + 1)
    first = np.array(first, np.int64)
    differences = (first[1:] - 1) * (100 - percent) // percent
    return first, differences, np.where(differences > 0, differences + 2 + differences // 12, 1)


def shingle_sets(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct word n-grams as ascending hashes end to end, their offsets, and a code per set.

    A text with fewer words counts as one n-gram; without words its set is empty and its code 0.
    """
    data, offsets = textscan.flat(batch.column("text"))
    data = textscan.lower(data)
    starts, ends, offsets = textscan.word_spans(data, offsets, textscan.SPACED_WORD)
    codes, counts = textscan.span_hashes(data, starts, ends), np.diff(offsets)
    grams = textscan.gram_hashes(codes, words)
    text = np.repeat(np.arange(len(counts)), counts)[: len(grams)]
    whole = np.arange(len(grams)) + words <= offsets[text + 1]
    grams, text = [grams[whole]], [text[whole]]
    for n in range(1, words):
        short = np.flatnonzero(counts == n)
        if len(short):
            grams.append(textscan.gram_hashes(codes, n)[offsets[short]])
            text.append(short)
    grams, text = np.concatenate(grams), np.concatenate(text)
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[fresh], text[fresh]
    offsets = np.searchsorted(text, np.arange(len(counts) + 1))
    total = np.append(np.uint64(0), np.cumsum(textscan.mix(grams), dtype=np.uint64))
    sizes = np.diff(offsets)
    codes = textscan.mix(total[offsets[1:]] - total[offsets[:-1]] + sizes.astype(np.uint64))
    return grams, offsets, np.where(sizes > 0, codes, np.uint64(0))


def _signatures(words: int, percent: int):
    first, differences, parts = _bands(percent)

    def run(batches):
        for batch in textscan.pieces(batches, "text"):
            grams, offsets, codes = shingle_sets(batch, words)
            sizes = np.diff(offsets)
            once = np.zeros(len(codes), bool)
            once[np.unique(codes, return_index=True)[1]] = True  # copies in one piece speak once
            text = np.repeat(np.arange(len(sizes)), sizes)
            grams, text = grams[once[text]], text[once[text]]
            scattered = textscan.mix(grams ^ np.uint64(0x5851F42D4C957F2D))
            for lower_band in (0, 1):  # a set meets others as the smaller or as the larger one
                band = np.searchsorted(first, sizes, side="right") - 1 - lower_band
                used = once & (sizes > 0) & (band >= 0) & (differences[np.maximum(band, 0)] > 0)
                mine = used[text]
                t, g, s = text[mine], grams[mine], scattered[mine]
                if not len(t):
                    continue
                part = ((g >> np.uint64(32)) * parts[band[t]].astype(np.uint64)) >> np.uint64(32)
                begins = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (t[1:] != t[:-1])))
                owner = t[begins]
                place = (band[owner].astype(np.uint64) << np.uint64(40)) + part[begins] + np.uint64(1)
                signature = textscan.mix(np.add.reduceat(s, begins) + textscan.mix(place))
                # Sets with too many empty parts might agree on those alone: let them all meet.
                empty = parts[band] - np.bincount(owner, minlength=len(sizes))
                sparse = np.flatnonzero(used & (empty >= parts[band] - differences[band]))
                signature = np.concatenate([signature, textscan.mix(band[sparse].astype(np.uint64) << np.uint64(40))])
                owner = np.concatenate([owner, sparse])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tables.signed(signature)), pa.array(tables.signed(codes[owner]))], names=["signature", "code"]
                )

    return run


def _bitmap(grams: np.ndarray) -> bytes:
    """Whether an odd number of n-grams falls on each bit; there are two to four bits per n-gram."""
    bits = max(_BITMAP_WORDS * 64, 2 << int(len(grams) - 1).bit_length())
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def _sets(words: int, candidates):
    def run(batches):
        for batch in textscan.pieces(batches, "text"):
            grams, offsets, codes = shingle_sets(batch, words)
            wanted = tables.may_hold(candidates.value, codes)
            first = np.zeros(len(codes), bool)
            first[np.unique(codes, return_index=True)[1]] = True
            sets = [grams[a:b] if w else None for a, b, w in zip(offsets[:-1], offsets[1:], wanted & first, strict=True)]
            columns = [pa.array([None if s is None else make(s) for s in sets], pa.binary()) for make in (_bitmap, np.ndarray.tobytes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(tables.signed(codes)), *columns],
                names=["doc_id", "n_shingles", "code", "bitmap", "hashes"],
            )

    return run


def _may_link(percent: int):
    """Join the sets of a tile whose bitmaps leave room for a link, each to the first one of its group."""

    def run(tile: pa.Table) -> pa.Table:
        codes, sizes = np.asarray(tile.column("code")), np.asarray(tile.column("n_shingles"))
        maps = [np.frombuffer(b, np.uint64) for b in tile.column("bitmap").to_pylist()]
        narrow = min(map(len, maps))
        maps = np.stack([np.bitwise_xor.reduce(m.reshape(-1, narrow)) for m in maps])
        left, a, b = np.arange(len(codes)), [], []
        while len(left) > 1:
            root, left = left[0], left[1:]
            waiting = [root]
            while waiting and len(left):
                i = waiting.pop()
                differing = np.bitwise_count(maps[left] ^ maps[i]).sum(axis=1, dtype=np.int64)
                differing = np.maximum(differing, np.abs(sizes[left] - sizes[i]))
                both = sizes[left] + sizes[i]
                overlap = (both - differing) // 2
                near = 100 * overlap >= percent * (both - overlap)
                waiting += left[near].tolist()
                a.append(codes[left[near]])
                b.append(np.full(len(a[-1]), codes[root]))
                left = left[~near]
        none = [np.zeros(0, np.int64)]
        return pa.table({"a": np.concatenate(a or none), "b": np.concatenate(b or none)})

    return run


def _compare(percent: int):
    def run(tile: pa.Table) -> pa.Table:
        codes = np.asarray(tile.column("code"))
        sets = [np.frombuffer(s, np.uint64) for s in tile.column("hashes").to_pylist()]
        sizes = np.array([len(s) for s in sets], np.int64)
        order = np.lexsort((codes, sizes))
        codes, sizes, sets = codes[order], sizes[order], [sets[i] for i in order]
        bits = np.zeros((len(sets), _BITMAP_WORDS * 64), np.uint8)
        for i, s in enumerate(sets):
            bits[i] = np.bincount((s % np.uint64(_BITMAP_WORDS * 64)).astype(np.int64), minlength=_BITMAP_WORDS * 64) & 1
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        groups, label = Groups(len(sets)), np.arange(len(sets))
        smallest = np.searchsorted(sizes * 100, sizes * percent)  # first set large enough for each
        for i in range(1, len(sets)):
            begin = int(smallest[i])
            differing = np.bitwise_count(bitmaps[begin:i] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
            both = sizes[begin:i] + sizes[i]
            overlap = (both - differing) // 2
            near = np.flatnonzero(100 * overlap >= percent * (both - overlap))[::-1] + begin
            while len(near):
                j = int(near[0])
                place = np.searchsorted(sets[i], sets[j])
                shared = int((sets[i][np.minimum(place, len(sets[i]) - 1)] == sets[j]).sum())
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    groups.join(i, j)
                    a, b = label[i], label[j]
                    label[label == max(a, b)] = min(a, b)
                    near = near[label[near] != label[i]]
                else:
                    near = near[1:]
        label = groups.labels()
        return pa.table({"a": codes, "b": codes[label]}).filter(pa.array(label != np.arange(len(sets))))

    return run


def _in_tiles(sets: DataFrame, group: str):
    """Cut each group of `size` sets into blocks, and give every pair of blocks a tile of its own."""
    blocks = F.ceil(F.col("size") / BLOCK)
    sets = sets.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("code"), "blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least(other, "block").alias("x"), F.greatest(other, "block").alias("y")),
    )
    return sets.withColumn("tile", F.explode(pairs)).drop("size", "blocks", "block").groupBy(group, "tile")


def link_near_duplicates(documents: DataFrame, percent: int = PERCENT, words: int = SHINGLE) -> DataFrame:
    """Group documents that links reach from one another; a link is a Jaccard similarity of `percent` or more.

    documents needs doc_id and text; other columns are ignored. Words are separated by white space
    and compared in lower case. Returns doc_id, n_shingles and component_id, the smallest doc_id
    of the group. A null or blank text has no n-grams and is its own group. Repeated rows are
    copies of each other, and so stay in one group.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    spark = documents.sparkSession

    signatures = texts.mapInArrow(_signatures(words, percent), "signature bigint, code bigint")
    same = Window.partitionBy("signature")
    meeting = signatures.withColumn("low", F.min("code").over(same)).withColumn("high", F.max("code").over(same))
    meeting = meeting.filter("low < high").select("signature", "code").distinct()
    # Similar sets share many parts; one meeting of the same sets is enough.
    meeting = meeting.withColumn("size", F.count("*").over(same)).withColumn("sets", F.bit_xor(F.xxhash64("code")).over(same))
    meeting = tables.cut_lineage(meeting)
    once = meeting.groupBy("size", "sets").agg(F.min("signature").alias("signature")).select("signature")
    meeting = tables.cut_lineage(meeting.join(once, "signature").select(F.col("signature").alias("meeting"), "code", "size"))

    bitmap = spark.sparkContext.broadcast(tables.membership_filter(meeting, "code"))
    scanned = tables.cut_lineage(
        texts.mapInArrow(_sets(words, bitmap), f"doc_id {id_type}, n_shingles bigint, code bigint, bitmap binary, hashes binary")
    )
    maps = scanned.filter("bitmap is not null").select("code", "n_shingles", "bitmap").dropDuplicates(["code"])
    possible = _in_tiles(meeting.join(maps, "code"), "meeting").applyInArrow(_may_link(percent), "a bigint, b bigint")
    groups = tables.cut_lineage(components(possible).withColumnRenamed("node", "code"))
    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("size")), "component")
    arrays = scanned.filter("hashes is not null").select("code", "hashes").dropDuplicates(["code"])
    links = _in_tiles(arrays.join(sized, "code"), "component").applyInArrow(_compare(percent), "a bigint, b bigint")
    groups = components(links).withColumnRenamed("node", "code")
    labelled = scanned.select("doc_id", "n_shingles", "code").join(groups, "code", "left").withColumn("component", F.coalesce("component", "code"))
    smallest = labelled.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their distinct four-word sequences."""
    return link_near_duplicates(read_table(spark, sf_dir, "documents"))
