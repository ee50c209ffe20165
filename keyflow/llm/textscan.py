"""Whole columns of text as flat NumPy arrays: words, hashes and fingerprints without Python strings.

The functions take the bytes of many documents end to end, with the offsets at which documents
begin, so that one array operation serves thousands of documents. Separators are ASCII, so UTF-8
texts can be cut byte by byte. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20


def _byte_class(inside) -> np.ndarray:
    return np.array([inside(b) for b in range(256)])


SPACED_WORD = _byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
"""Bytes of words that white space separates."""
PLAIN_WORD = _byte_class(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
"""Bytes of lower-case words made of letters and digits; everything beyond ASCII counts as a letter."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection, so distinct numbers stay distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64; grown tables are kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the len(column) + 1 offsets of the texts in them."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `most` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z only."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each text (one more entry than texts)."""
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = inside[data]
    first = word[1:-1] & ~word[:-2]
    last = word[1:-1] & ~word[2:]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]  # a word also ends where its text ends
    first[begins] = word[begins + 1]
    last[begins[1:] - 1] = word[begins[1:]]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def _prefix_hash(codes: np.ndarray) -> np.ndarray:
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power_table(_BASE, len(codes)), out=total[1:])
    return total


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[start:end], equal for equal bytes."""
    total = _prefix_hash(_BYTE_CODES[data])
    raw = (total[ends] - total[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


def gram_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of every k consecutive codes (bytes or word hashes)."""
    if len(codes) < k:
        return np.zeros(0, np.uint64)
    total = _prefix_hash(_BYTE_CODES[codes] if codes.dtype == np.uint8 else codes)
    return mix((total[k:] - total[:-k]) * _power_table(_BASE_INVERSE, len(total))[: len(total) - k])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values."""
    if len(values) < width:
        return values[:0]
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest hash of some `width` consecutive ones (the leftmost of equals).

    Equal stretches of text choose equal positions, and no `width` positions go without a choice.
    """
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    bits = np.uint64(max(1, len(hashes).bit_length()))
    place = np.arange(len(hashes), dtype=np.uint64)
    lowest = sliding_min(((hashes >> bits) << bits) | place, width) & ((np.uint64(1) << bits) - np.uint64(1))
    return np.unique(lowest).astype(np.int64)
