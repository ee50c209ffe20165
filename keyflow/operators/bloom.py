"""Bloom filters (Bloom, 1970) in blocks, built and probed with Spark's aggregates and joins.

A filter is a set of blocks of ``k`` 64-bit words. A key's hash names its block, and the key sets one
bit in each word of it. Blocks without any bit are not stored, so a filter takes no more room than its
own keys need, however long the filters are that it is merged with. Filters that share ``m`` and ``k``
merge by OR, so per-partition filters give the table's filter without re-reading the rows. A probe key
meets its one block in an equality join, and might exist when all its ``k`` bits are set.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64
MIN_BITS = 32768
# Target false-positive rate; half of the 1% a prefilter may allow, to absorb estimate error.
DEFAULT_FPP = 0.005
# Some blocks get more keys than others, which more room makes up for.
BLOCK_MARGIN = 1.15


def size_filter(n_items: int, fpp: float = DEFAULT_FPP) -> tuple[int, int]:
    """Bits ``m`` and hash count ``k`` for ``n_items`` at false-positive rate ``fpp``."""
    n = max(1, n_items)
    bits = -n * math.log(fpp) / (math.log(2) ** 2)
    k = min(max(1, round(bits / n * math.log(2))), 16)
    return max(MIN_BITS, math.ceil(bits * BLOCK_MARGIN)), k


def _words(k: int) -> list[str]:
    return [f"word{i}" for i in range(k)]


def _block(key: Column, m: int, k: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(math.ceil(m / (WORD_BITS * k)))).alias("block")


def _bits(key: Column, k: int) -> list[Column]:
    """The key's bit in each word of its block; one hash value holds the places of ten bits."""
    hashes = [F.xxhash64(F.lit(f"keyflow-bloom-{i}"), key) for i in range(math.ceil(k / 10))]
    place = [F.shiftrightunsigned(hashes[i // 10], 6 * (i % 10)).bitwiseAND(F.lit(WORD_BITS - 1)).cast("int") for i in range(k)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), p).alias(w) for p, w in zip(place, _words(k), strict=True)]


def build_filters(df: DataFrame, key: str, by: list[str], m: int, k: int) -> DataFrame:
    """One filter per group of ``by``: rows (by..., block, word0, word1, ...) for blocks with any bit set."""
    keys = df.select(*by, _block(F.col(key), m, k), *_bits(F.col(key), k))
    return keys.groupBy(*by, "block").agg(*[F.bit_or(w).alias(w) for w in _words(k)])


def merge_filters(filters: DataFrame) -> DataFrame:
    """OR the filters block by block into one: rows (block, word0, word1, ...)."""
    return filters.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in filters.columns if re.fullmatch(r"word\d+", w)])


def might_contain(probes: DataFrame, key: str, merged: DataFrame, m: int, k: int) -> DataFrame:
    """Each distinct probe key with ``might_exist``: no false negatives, false positives near ``fpp``."""
    keys = probes.select(F.col(key)).distinct()
    bits = [b.alias(f"_{w}") for b, w in zip(_bits(F.col(key), k), _words(k), strict=True)]
    met = keys.select(key, _block(F.col(key), m, k), *bits).join(merged, "block", "left")
    found = F.lit(True)
    for w in _words(k):
        found = found & (F.col(w).bitwiseAND(F.col(f"_{w}")) != 0)
    return met.select(key, F.coalesce(found, F.lit(False)).alias("might_exist"))
