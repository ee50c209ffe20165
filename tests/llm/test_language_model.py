import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from keyflow.llm import language_model as lm


def model(rng, states=3, classes=4):
    share = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.random(shape))
    return lm.HiddenMarkov(share(states), share(states, states), share(states, classes).T.copy())


def test_likelihood_equals_summing_over_all_paths():
    rng = np.random.default_rng(1)
    m = model(rng)
    sequences = [rng.integers(0, 4, n) for n in (1, 5, 3, 6, 3)]
    for s, got in zip(sequences, lm._Together(sequences).log_likelihood(m), strict=True):
        total = 0
        for path in itertools.product(range(3), repeat=len(s)):
            p = m.start[path[0]] * m.emit[s[0], path[0]]
            for i in range(1, len(s)):
                p *= m.step[path[i - 1], path[i]] * m.emit[s[i], path[i]]
            total += p
        assert math.isclose(got, math.log10(total), abs_tol=1e-9)


def test_expected_counts_raise_the_likelihood():
    rng = np.random.default_rng(2)
    m, sequences = model(rng), [rng.integers(0, 4, n) for n in (30, 2, 11, 50)]
    together, before = lm._Together(sequences), -np.inf
    for _ in range(8):
        now = together.log_likelihood(m).sum()
        assert now >= before - 1e-9
        before = now
        start, step, emit = np.split(together.expected_counts(m), [3, 12])
        step, emit = step.reshape(3, 3), emit.reshape(-1, 3)
        assert np.isclose(start.sum(), 4) and np.isclose(step.sum(), 93 - 4) and np.isclose(emit.sum(), 93)
        m = lm.HiddenMarkov(start / 4, step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def test_scores(spark):
    rng = random.Random(3)
    vocabularies = [[a + b + "o" for a in "bcdfg" for b in "aeiou"], [a + b + "n" for a in "klmpr" for b in "aeiou"]]
    texts = [None, "", "  ", "Unseen"] + [" ".join(rng.choice(vocabularies[i % 2]).title() for _ in range(rng.randrange(1, 60))) for i in range(300)]
    docs = spark.createDataFrame([(i, t, i % 5 == 0) for i, t in enumerate(texts)], "doc_id long, text string, held boolean").repartition(3)
    rows = {r.doc_id: r for r in lm.score_texts(docs, F.col("held") | (F.col("doc_id") == 3)).collect()}
    words = [[w.lower() for w in (t or "").split()] + [None] for t in texts]
    held = [i % 5 == 0 or i == 3 for i in range(len(texts))]
    count = Counter(w for ws, h in zip(words, held, strict=True) if not h for w in ws)
    n, v = sum(count.values()), len(count)
    for i, ws in enumerate(words):
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(ws), sum(w in count for w in ws), n)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in ws), abs_tol=1e-6)
        assert r.score < 0
    gain = sum(rows[i].score - rows[i].base_score for i in rows if held[i])
    assert gain > 0.1 * sum(rows[i].n_tokens for i in rows if held[i])


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_texts(none, F.lit(False)).count() == 0
    assert lm.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(True)).first().train_tokens == 0


def test_every_transition_and_token_counts_once_in_training():
    rng = np.random.default_rng(3)
    m, sequences = model(rng), [rng.integers(0, 4, n) for n in (1, 2, 256, 257, 258, 513, 1000)]
    stretches, opens = lm._stretches(sequences)
    start, step, emit = np.split(lm._Together(stretches).expected_counts(m, opens), [3, 12])
    tokens = sum(map(len, sequences))
    assert math.isclose(start.sum(), len(sequences)) and math.isclose(step.sum(), tokens - len(sequences))
    assert np.allclose(emit.reshape(-1, 3).sum(axis=1), np.bincount(np.concatenate(sequences), minlength=4))
