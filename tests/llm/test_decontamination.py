import random
import re

import pytest

from keyflow.llm.decontamination import find_benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items, window=10):
    for doc_id, text in documents:
        w = words(text)
        hit, found = set(), set()
        for item_id, item in items:
            v = words(item)
            size = min(window, len(v))
            shared = {tuple(v[i : i + size]) for i in range(len(v) - size + 1)} if size else set()
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in shared:
                    hit.update(range(i, i + size))
                    found.add(item_id)
        yield doc_id, len(w), len(hit), sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = ["Ab", "c", "É9", "d-e", "f,", "the"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(str(i), text(n)) for i, n in enumerate([0, 1, 3, 9, 10, 11, 14, 30, 60])]
    items += [("twice", items[7][1]), ("null", None), ("rare", "zz yy xx")]
    documents = [(i, text(rng.randrange(60))) for i in range(60)]
    documents += [(100 + i, text(8) + " " + items[i % 9][1] + "\n" + text(5)) for i in range(20)]
    documents += [(200, None), (201, ""), (202, "!?"), (203, text(3000)), (203, "zz-yy  XX"), (204, items[8][1])]
    return documents, items


def test_equals_brute_force(spark, rows):
    documents, items = rows
    docs = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, item_id string").repartition(3)
    got = find_benchmark_overlap(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got) == sorted(expected(documents, items))
    assert all(r.n_hit == sum(s.stop - s.start for s in r.hit_spans) for r in got)


def test_long_items_only(spark, rows):
    documents, items = rows
    items = [x for x in items if len(words(x[1])) >= 10]
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    got = find_benchmark_overlap(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got) == sorted(expected(documents, items))


def test_empty_tables(spark, rows):
    documents, items = rows
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    assert {r.n_hit for r in find_benchmark_overlap(docs, none).collect()} == {0}
    assert find_benchmark_overlap(docs.limit(0), spark.createDataFrame(items, "item_id string, text string")).count() == 0
