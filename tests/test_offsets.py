import random

from keyflow.operators import offsets


def runs(numbers):
    """Ranges of consecutive numbers, each with the gap before it."""
    out = []
    for n in sorted(set(numbers)):
        if out and out[-1][1] == n - 1:
            out[-1][1] = n
        else:
            out.append([n, n, n - out[-1][1] - 1 if out else None])
    return [tuple(r) for r in out]


def test_ranges_hold_exactly_the_positions(spark):
    rng = random.Random(5)
    taken = {0: [rng.randrange(60) for _ in range(60)], 1: list(range(65_500, 65_600)) + [7, 7, 131_072], 2: [3]}
    schema = "topic string, partition int, offset long"
    rows = [("t", p, o) for p, found in taken.items() for o in found]
    rng.shuffle(rows)
    first, second = (offsets.offset_ranges(spark.createDataFrame(part, schema)) for part in (rows[:90], rows[70:]))
    merged = offsets.merge_ranges(first.unionByName(second))
    got = sorted(tuple(r) for r in offsets.with_missing(merged).collect())
    assert got == sorted(("t", p, *r) for p, found in taken.items() for r in runs(found))

    asked = [("t", p, o) for p in (0, 1, 2, 3) for o in [*range(62), 65_499, 65_500, 65_599, 65_600, 131_072]]
    inside = offsets.positions_within(spark.createDataFrame(asked, schema), merged).collect()
    assert sorted(tuple(r) for r in inside) == sorted(set(asked) & set(rows))


def test_no_positions(spark):
    none = spark.createDataFrame([], "topic string, partition int, offset long")
    assert offsets.offset_ranges(none).count() == 0
