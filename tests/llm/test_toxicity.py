import random

import numpy as np
import pytest

from keyflow.llm import toxicity

# Invented words stand in for insults.
BAD = ["zorgish", "blarfed", "krumpy"]


def make(rng, toxic, size):
    words = [rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + rng.choice(["", "s", "ing"]) for _ in range(size)]
    for _ in range(toxic * rng.randrange(1, 6)):
        words.insert(rng.randrange(size + 1), rng.choice(BAD) + rng.choice(["", ".", "est"]))
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    return [(i, make(rng, i % 4 == 0, rng.choice([5, 40, 400])), int(i % 4 == 0)) for i in range(800)]


def test_held_out_documents(spark, rows):
    docs = spark.createDataFrame([(i, t, "kept") for i, t, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 500] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, labels)
    got = toxicity.score_severity(docs, model)
    assert got.columns == ["doc_id", "text", "toxic", "severity", "toxicity"]
    held_out = [r for r in got.collect() if r.doc_id >= 500]
    right = sum((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in held_out)
    assert right >= 0.98 * len(held_out)
    assert all(0 <= r.toxicity <= r.severity <= 2 for r in held_out)


def test_odd_rows_and_missing_labels(spark, rows):
    docs = spark.createDataFrame([(None, "alpha"), (1, None), (2, ""), (2, "zorgish " * 50000)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.score_severity(docs, toxicity.fit_severity(docs, none)).collect()
    assert len(scored) == 4 and max(r.severity for r in scored) < 0.01
    assert toxicity.score_severity(docs.limit(0), toxicity.fit_severity(docs.limit(0), none)).count() == 0


def test_fit_recovers_ordered_grades():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 2, (4000, 3)).astype(np.float32)
    score = x @ np.array([2.0, -1.0, 0.0]) + rng.logistic(size=4000)
    grade = (score > 0).astype(int) + (score > 1.5)
    weights, cuts = toxicity.fit_cumulative_link(x, grade, 3)
    assert np.allclose(weights, [2, -1, 0], atol=0.25) and np.allclose(cuts, [0, 1.5], atol=0.25)


def test_long_clean_texts_stay_clean(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghij") for _ in range(7)) for _ in range(40000)]

    def text(toxic):
        found = rng.choices(words, k=rng.choice([60, 150, 600]))
        for _ in range(toxic * len(found) // 30):
            found.insert(rng.randrange(len(found)), rng.choice(BAD))
        return " ".join(found)

    rows = [(i, text(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_severity(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int"))
    clean = [text(False) for _ in range(400)]
    long = [" ".join(clean[i : i + n]) for n in (20, 100, 400) for i in range(0, 400, n)]
    insulted = [f"{t} {text(True)} {t}" for t in long[-3:]]
    scored = toxicity.score_severity(spark.createDataFrame(list(enumerate(long + insulted)), "doc_id long, text string"), model).collect()
    assert [r.toxicity >= 0.5 for r in sorted(scored, key=lambda r: r.doc_id)] == [False] * len(long) + [True] * len(insulted)
