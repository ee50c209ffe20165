import numpy as np
import pytest

from keyflow.llm import vector_groups


def expected(rows, cosine):
    good = lambda v: v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and good(v)}
    label = {i: l for i, _, l in rows}
    links = {i: [j for j in unit if i != j and i in unit and label[i] == label[j] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine] for i, _, _ in rows}
    out = []
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        out.append((i, len(links[i]), min(seen), min(seen) == i))
    return sorted(out)


@pytest.mark.parametrize("cosine", [0.93, 0.5])
def test_equals_comparing_all_pairs(spark, cosine, monkeypatch):
    monkeypatch.setattr(vector_groups, "BLOCK", 40)
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((12, 6))
    rows = []
    for i in range(500):
        v = centres[rng.integers(12)] + rng.choice([0.1, 0.3, 2.0]) * rng.standard_normal(6)
        rows.append((int(rng.permutation(10)[0]) + 10 * i, [float(x) for x in v], int(i % 5 == 0)))
    rows += [(6000 + i, rows[0][1], rows[0][2]) for i in range(120)]  # many copies
    rows += [(7000, None, 1), (7001, [], 1), (7002, [0.0] * 6, 1), (7003, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (7004, [float("nan")] * 6, 1), (7005, rows[0][1], None), (7006, [1.0, 2.0], 1), (7007, [2.0, 4.0], 1)]
    frame = spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<double>, label int").repartition(4)
    assert sorted(map(tuple, vector_groups.link_vectors(frame, cosine).collect())) == expected(rows, cosine)


def test_no_vectors(spark):
    assert vector_groups.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
