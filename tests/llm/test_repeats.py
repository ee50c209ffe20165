import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm.repeats import _repeated_stretch, begin_alike, remove_repeats
from keyflow.llm.suffixes import suffix_order


def test_suffix_order_equals_sorting():
    rng = random.Random(1)
    for _ in range(1500):
        text = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(30))]
        assert suffix_order(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_places_that_begin_alike():
    rng = random.Random(2)
    for least in (1, 2, 3):
        for _ in range(300):
            text = [rng.randrange(5) for _ in range(rng.randrange(40))]
            starts = [tuple(text[i : i + least]) for i in range(len(text))]
            times = Counter(s for s in starts if len(s) == least and 0 not in s)
            assert begin_alike(np.array(text, np.int64), least).tolist() == [i for i, s in enumerate(starts) if times[s] > 1]


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    starts = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if starts[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield bytes(b for b, g in zip(t, gone, strict=True) if not g), len(t), sum(gone), runs


@pytest.mark.parametrize("length", [20, 200])
def test_equals_brute_force(spark, length):
    rng = random.Random(length)
    letters = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passages = [letters(rng.choice([length - 2, length, length + 1, 2 * length, 5 * length])) for _ in range(12)]
    texts = [None, "", "x", "a" * (3 * length), "ab" * length + letters(9), letters(length)]
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts.append(letters(rng.randrange(0, 2 * length)))
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage) // 2)
            parts.append(rng.choice([passage, passage[cut:], passage[: len(passage) - cut]]))
        texts.append("".join(parts))
    texts += texts[5:12]
    docs = spark.createDataFrame([(i % 60, t, i, "left") for i, t in enumerate(texts)], "doc_id long, text string, row int, whole string").repartition(5)
    got = {r.row: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs, length).collect()}
    assert [got[i] for i in range(len(texts))] == list(expected(texts, length))


def test_whole_characters_and_no_rows(spark):
    text = "é" * 30 + "x"
    docs = spark.createDataFrame([(1, "ab" + text), (2, text + "è")], "doc_id long, text string")
    assert all(bytes(r.kept).decode() is not None for r in remove_repeats(docs, 21, whole_characters=True).collect())
    assert remove_repeats(docs.limit(0)).count() == 0


def test_many_surroundings_of_one_anchor_take_little_memory():
    # Random bytes around one anchor; every other surrounding has a string in common with the next one.
    rng, rows = np.random.default_rng(3), 12_000
    cut = np.repeat(rng.integers(97, 123, (rows // 2, 336), np.uint8), 2, axis=0)
    cut[::2, :50] = 65
    table = pa.table({
        "anchor": pa.array(np.zeros(rows, np.int64)),
        "_key": pa.array(np.arange(rows)),
        "at": pa.array(np.full(rows, 500, np.int32)),
        "left": pa.array(np.full(rows, 136, np.int32)),
        "bytes": pa.array([c.tobytes() for c in cut], pa.binary()),
    })
    tracemalloc.start()
    found = _repeated_stretch(table, 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pydict() == {"_key": list(range(rows)), "start": [500 - 86] * rows, "stop": [700] * rows}
    assert peak < 100e6
