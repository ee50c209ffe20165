"""Group embedding vectors that point almost the same way, without losing a link.

Spherical k-means, fitted on a bounded sample, assigns every vector to its nearest centre. A vector
can only be linked to a vector of another cell if it lies close enough to the plane between the two
centres; then it meets that cell too. Cells are cut into blocks, and pairs of blocks are compared by
matrix products in double precision. A pair of blocks returns a number of links per vector and at
most one link per vector towards its group, so large groups of copies stay cheap to pass on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.llm import tables
from keyflow.llm.components import components
from keyflow.sources.tables import read_table

COSINE = 0.93
SAMPLE = 20_000
"""At most so many vectors are used to fit the centres."""
BLOCK = 2048
_MOST_CELLS = 256


def _unit(column: pa.Array) -> np.ndarray:
    vectors = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_centres(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centres of unit length that attract the vectors with the largest cosine."""
    rng = np.random.default_rng(1)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return np.unique(centres, axis=0)


def _assign(shared, cosine: float):
    def run(batches):
        centres = shared.value
        gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2)
        reach = np.sqrt(1 - cosine**2) + 1e-9
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(batch.column("vector"))
            near = unit @ centres.T
            cell = np.argmax(near, axis=1)
            ahead = near[np.arange(len(near)), cell][:, None] - near
            meets = ahead <= reach * gaps[cell]
            meets[np.arange(len(near)), cell] = True
            row, other = np.nonzero(meets)
            raw, width = unit.tobytes(), 8 * unit.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("label"),
                    pa.array(cell.astype(np.int32)),
                    tables.lists(pa.array(other.astype(np.int32)), np.bincount(row, minlength=len(near))),
                    pa.array([raw[i : i + width] for i in range(0, len(raw), width)], pa.binary()),
                ],
                names=["vec_id", "label", "cell", "meets", "unit"],
            )

    return run


def _lowest(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every row and column of a table of links between them."""
    rows = np.arange(links.shape[0])
    while True:
        columns = np.where(links, rows[:, None], len(rows)).min(axis=0, initial=len(rows))
        lower = np.minimum(rows, np.where(links, columns[None], len(rows)).min(axis=1, initial=len(rows)))
        if (lower == rows).all():
            return rows, columns
        rows = lower


def _compare(cosine: float):
    def run(tile: pa.Table) -> pa.Table:
        ids, first = tile.column("vec_id").to_numpy(), tile.column("first").to_numpy()
        unit = np.frombuffer(b"".join(tile.column("unit").to_pylist()), np.float64).reshape(len(ids), -1)
        both = tile.column("second").to_numpy()
        a, b = np.flatnonzero(first), np.flatnonzero(both)
        links = unit[a] @ unit[b].T >= cosine
        links &= a[:, None] != b[None]
        within = len(a) == len(b) and (a == b).all()
        counts = np.zeros(len(ids), np.int64)
        counts[a] += links.sum(axis=1)
        if not within:
            counts[b] += links.sum(axis=0)
        rows, columns = _lowest(links)
        group = ids[a][rows]
        linked = np.flatnonzero(columns < len(a))
        pairs = [(ids[a], group), (ids[b][linked], ids[a][columns[linked]])]
        node, towards = (np.concatenate(x) for x in zip(*pairs, strict=True))
        told = np.flatnonzero(counts)
        return pa.table(
            {
                "a": np.concatenate([ids[told], node[node != towards]]),
                "b": np.concatenate([ids[told], towards[node != towards]]),
                "n": np.concatenate([counts[told], np.zeros(int((node != towards).sum()), np.int64)]),
            }
        )

    return run


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least `cosine`, and group what links reach.

    vectors needs vec_id (a whole number), embedding and label. Vectors without a label, null or
    zero vectors, and those with null or infinite parts link with nothing. Rows that repeat whole
    count once. Returns vec_id, n_links, component_id (the smallest vec_id of the group) and kept,
    which is true for one vector of each group.
    """
    if not 0 < cosine <= 1:
        raise ValueError("cosine must be above 0 and at most 1")
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector")).distinct()
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = vectors.filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & sound).withColumn("label", F.concat_ws(":", F.col("label").cast("string"), F.size("vector").cast("string")))
    every = vectors.select("vec_id")
    widths = usable.groupBy("label", F.size("vector").alias("width")).agg(F.count("*").alias("n")).groupBy("width").agg(F.max("n").alias("most")).collect()
    links = None
    for width, most in widths:  # as a rule all vectors have one width
        of_width = usable.filter(F.size("vector") == width)
        sample = of_width.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
        centres = spherical_centres(_unit(sample.column("vector").combine_chunks()), min(_MOST_CELLS, -(-most // BLOCK)))
        assigned = tables.cut_lineage(
            of_width.mapInArrow(_assign(spark.sparkContext.broadcast(centres), cosine), "vec_id bigint, label string, cell int, meets array<int>, unit binary")
        )
        cells = assigned.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        mine = assigned.join(cells, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
        other = cells.select("label", F.col("cell").alias("other"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other_block"))
        here, there = F.struct(F.col("cell").alias("c"), F.col("block").alias("b")), F.struct(F.col("other").alias("c"), F.col("other_block").alias("b"))
        tiles = (
            mine.withColumn("other", F.explode("meets"))
            .join(other, ["label", "other"])
            .select("label", "vec_id", "unit", F.least(here, there).alias("x"), F.greatest(here, there).alias("y"), (here <= there).alias("first"), (here >= there).alias("second"))
        )
        found = tiles.groupBy("label", "x", "y").applyInArrow(_compare(cosine), "a bigint, b bigint, n bigint")
        links = found if links is None else links.union(found)
    if links is None:
        links = spark.createDataFrame([], "a bigint, b bigint, n bigint")
    links = tables.cut_lineage(links)
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups = components(links.filter("n = 0")).select(F.col("node").alias("vec_id"), "component")
    return (
        every.join(counts, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are nearly the same, and the one to keep of each."""
    return link_vectors(read_table(spark, sf_dir, "embeddings"))
