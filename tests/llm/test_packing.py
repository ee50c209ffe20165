import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from keyflow.llm import packing
from keyflow.llm.textscan import flat
from keyflow.llm.tokens import TokenIds


def padding(length, size):
    return 0 if length & (length - 1) == 0 else size - length


def best_cost(penalty, end, size, word_cut):
    """Least cost over every way to cut, by trying all starts of every sequence."""
    cost = [0] + [None] * end
    for stop in range(1, end + 1):
        cut = 0 if stop == end else penalty.get(stop, word_cut)
        cost[stop] = min(cost[start] + size - (stop - start) + cut for start in range(max(0, stop - size), stop))
    return cost[end]


def test_cuts_cost_least():
    rng = random.Random(1)
    for _ in range(300):
        size, end = 16, rng.randrange(1, 90)
        penalty = {p: rng.choice([0, 1]) for p in range(1, end) if rng.random() < 0.15} | {end: 0}
        places = sorted(penalty)
        cuts = packing.choose_cuts(places, [penalty[p] for p in places], end, True, size, 3)
        lengths = np.diff([0, *cuts])
        assert cuts[-1] == end and lengths.min() > 0 and lengths.max() <= size
        cost = sum(padding(int(n), size) for n in lengths) + sum(penalty.get(c, 3) for c in cuts[:-1])
        assert cost <= best_cost(penalty, end, size, 3)


def test_stretch_without_boundaries():
    cuts = packing.choose_cuts([10, 100], [1, 0], 100, True, 16, 3)
    assert max(np.diff([0, *cuts])) <= 16 and cuts[-1] == 100


@pytest.fixture(scope="module")
def public_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_ids_equal_the_public_tokenizer(public_tokenizer):
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\r\n", "\t", "\xa0", "\u3000", "\u2003", "\u180e", "\x85", "\x1c", "I'll", "'s", "don't", "x", "word", " ort", " straße", ",", "12", "³", ".", "...", "é", "日本", "🙂", "\x00", "<|endoftext|>", "_"]
    ids = TokenIds()
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(3000)]
    for part in (texts[:1000], texts[1000:]):
        encoded, offsets = ids.encode(*flat(pa.array(part)))
        for text, a, b in zip(part, offsets[:-1], offsets[1:], strict=True):
            assert encoded[a:b].tolist() == public_tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_restore_every_document(spark, public_tokenizer, monkeypatch):
    rng = random.Random(3)
    texts = [None, "", "One. Two. Three."] + [" ".join(rng.choice(["alpha", "be.", "gam\nma", "δ"]) for _ in range(rng.choice([3, 50, 900, 9000]))) for _ in range(40)]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(2)
    pieces = packing.pack_documents(docs).toPandas().sort_values(["doc_id", "start"])
    for i, text in enumerate(texts):
        mine = pieces[pieces.doc_id == i]
        ids = np.frombuffer(b"".join(mine.tokens), np.uint32).tolist()
        assert ids == public_tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert mine.start.tolist() == np.cumsum([0, *mine.length])[:-1].tolist() and set(mine.doc_tokens) == {len(ids)}
    sequences = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    wasted = 0
    for _, s in sequences:
        assert s.offset.tolist() == np.cumsum([0, *s.length])[:-1].tolist() and s.length.sum() <= 1024
        wasted += padding(int(s.length.sum()), 1024)
    assert wasted < 0.01 * pieces.length.sum()


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id string, text string")).count() == 0
