import random

import pytest

from keyflow.llm.components import components
from keyflow.llm.near_duplicates import link_near_duplicates


def shingles(text, n=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, percent):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted((d, len(sets[i]), min(e for k, (e, _) in enumerate(rows) if group[k] == group[i])) for i, (d, _) in enumerate(rows))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    word = lambda: rng.choice(["One", "two", "é", "x,"]) + str(rng.randrange(300))
    rows = [(900, None), (901, ""), (902, " \n"), (903, "a"), (904, "A"), (905, "a b"), (906, "a b c d e"), (907, "A b\tc d e")]
    common = [word() for _ in range(30)]
    for i in range(60):
        size = rng.choice([6, 12, 20, 40, 60, 200, 600])
        words = [word() for _ in range(size)] + (common if i % 3 == 0 else [])
        for copy in range(rng.choice([1, 1, 2, 6])):
            rows.append((i * 10 + copy, " ".join(words)))
            for _ in range(rng.choice([0, 1, 1, 2, 1 + size // 60])):
                words[rng.randrange(len(words))] = word()
            if rng.random() < 0.3:
                words += [word() for _ in range(size // 12)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("percent", [85, 60])
def test_equals_comparing_all_pairs(spark, rows, percent, monkeypatch):
    monkeypatch.setattr("keyflow.llm.near_duplicates.BLOCK", 3)
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, component int").repartition(4)
    assert sorted(map(tuple, link_near_duplicates(docs, percent).collect())) == expected(rows, percent)


def test_no_documents(spark):
    assert link_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(129, 200), (300, 300)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: 0 for x in range(41)} | {x: 100 for x in [*range(100, 130), 200]}
