"""Small helpers that the text operators share: row numbers, lineage cuts, bounded membership filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from keyflow.storage import work_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store df in the cluster's shared checkpoint folder and go on from there.

    Rows keep the values they were stored with, whatever happens to the executors that made them.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def extended(schema: StructType, **fields: str) -> StructType:
    """A copy of schema with more fields, given as name and type."""
    longer = StructType(list(schema.fields))
    for name, kind in fields.items():
        longer.add(name, kind)
    return longer


def row_numbers() -> Iterator[int]:
    """Endless numbers that no other task of the same stage hands out."""
    number = TaskContext.get().partitionId() << 40
    while True:
        yield number
        number += 1


def numbered(count: int, numbers: Iterator[int]) -> pa.Array:
    return pa.array([next(numbers) for _ in range(count)], pa.int64())


def signed(codes: np.ndarray) -> np.ndarray:
    """64-bit codes as Spark's signed longs."""
    return codes.view(np.int64)


def lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Cut values into consecutive lists of the given lengths."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


FILTER_BITS = 24


def membership_filter(df: DataFrame, column: str) -> np.ndarray:
    """A bitmap of the column's 64-bit codes: always 2 MiB, with no false negatives.

    Spark builds it from partial bitmaps; at most 512 rows of 4 KiB reach the driver. With many
    more codes than bits it lets more through, and the join that follows decides.
    """
    place = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1) + 1
    parts = (
        df.select(place.alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        .collect()
    )
    bitmap = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part in parts:
        start = (part.bucket - 1) * 4096
        bitmap[start : start + 4096] = np.frombuffer(part.bits, np.uint8)
    return bitmap


def may_hold(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code may be among those the bitmap was built from."""
    place = codes & np.uint64((1 << FILTER_BITS) - 1)
    return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
