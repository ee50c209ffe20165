import random
import re

from keyflow.llm import licenses


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_longest_stretches_equal_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        known = [[rng.randrange(1, 4) for _ in range(rng.randrange(1, 9))] for _ in range(3)]
        automaton = licenses.Automaton(known)
        text = [rng.randrange(1, 5) for _ in range(20)]
        for i, (state, length) in enumerate(automaton.read(text), 1):
            expected = {n: found for n, k in enumerate(known) if (found := longest(text[:i], k))[0]}
            assert length == max([0, *(size for size, _ in expected.values())])
            assert {n: (min(length, size), ends) for n, (size, ends) in automaton.longest(state).items()} == expected


def longest(text, known):
    """The longest suffix of a text that occurs in a known one, and where it ends there."""
    for size in range(len(text), 0, -1):
        ends = [e for e in range(size, len(known) + 1) if known[e - size : e] == text[-size:]]
        if ends:
            return size, ends
    return 0, []


def best_cover(text, known, least):
    """Most words of a known text that any ascending chain of long matches covers, by trying them all."""
    found = [longest(text[:i], known) for i in range(len(text) + 1)] + [(0, [])]
    matches = [(i - size, i, e - size, e) for i, (size, ends) in enumerate(found[:-1]) if size >= least and found[i + 1][0] <= size for e in ends]

    def extend(last, covered):
        options = [covered]
        for m in matches:
            if all(x < y for x, y in zip(last, m)) and m[0] - last[1] <= 12:
                options.append(extend(m, covered + m[1] - m[0] - max(0, last[1] - m[0], last[3] - m[2])))
        return max(options)

    return max([0, *(extend(m, m[1] - m[0]) for m in matches)])


def test_spans_equal_brute_force(spark):
    rng = random.Random(9)
    names = "abcdefghijklmnop"
    known = [("one", " ".join(names)), ("two", "a b c d e f x y a b c d e f z"), ("three", "p o n"), ("four", "g h i j k l m n o p a b c")]
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(1, 5)):
            source = rng.choice(known)[1].split()
            start = rng.randrange(len(source))
            words += source[start : start + rng.randrange(3, 16)] + ["q"] * rng.choice([0, 0, 1, 14])
        texts.append(words)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = 0
    for r in licenses.scan_licenses(docs, known, {}).collect():
        for label, text in known:
            size = len(text.split())
            cover = best_cover(texts[r.doc_id], text.split(), min(6, size))
            spans = [s for s in r.spans if s.label == label]
            assert max([0, *(s.covered for s in spans)]) == (cover / size if cover >= 0.8 * size else 0), (texts[r.doc_id], label)
            assert all(a.stop <= b.start for a, b in zip(spans, spans[1:]))
            found += len(spans)
    assert found > 100


def test_repeated_clauses_are_no_licence(spark):
    clauses = [
        "Permission is hereby granted, free of charge, to any person. " * 8,
        "you can redistribute it and/or modify it under the terms of the GNU. " * 5,
    ]
    docs = spark.createDataFrame(list(enumerate(clauses)), "doc_id long, text string")
    assert [r.spans for r in licenses.scan_licenses(docs).collect()] == [[], []]


def test_phrases_of_one_word(spark):
    docs = spark.createDataFrame([(1, "The Unlicense applies. unlicense"), (2, "no licence"), (3, None)], "doc_id long, text string")
    rows = licenses.scan_licenses(docs, [], {"unlicense": "unlicense"}).collect()
    assert {r.doc_id: [p.word for p in r.phrases] for r in rows} == {1: [1, 3], 2: [], 3: []}


def test_phrases_equal_brute_force(spark):
    rng = random.Random(6)
    pieces = ["MIT", "license", "License,", "apache", "general", "Public", "the", "of", "x\n", "gnu", "é", "under", "mit-license", "2.0"]
    texts = [None, "", "licensé"] + [" ".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, phrases string").repartition(3)
    for r in licenses.scan_licenses(docs).collect():
        w = words(texts[r.doc_id])
        places = [(i, label) for i in range(len(w)) for p, label in licenses.PHRASES.items() if w[i : i + len(p.split())] == p.split()]
        assert r.n_words == len(w) and sorted((p.word, p.label) for p in r.phrases) == sorted(places)


def test_licence_texts_are_found_despite_small_changes(spark):
    rows = []
    for i, (label, text) in enumerate(licenses.TEXTS):
        w = text.split()
        if len(w) > 25:
            w[len(w) // 2] = "whatever"
        rows.append((label, "Some words before this. " + " ".join(w).upper() + " And others after it."))
    rows += [("", "The rights of the people to use and to copy the law, as published in any version of it."), ("", "word " * 100000)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    for r in licenses.scan_licenses(docs).collect():
        labels = {s.label for s in r.spans}
        assert (r.doc_id in labels) if r.doc_id else not labels, (r.doc_id, labels)
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
