import random
import re
from collections import Counter, defaultdict

from keyflow.llm import collocations


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(rows, best, longest, least):
    """The same report from counts of every phrase, kept in dictionaries."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split("[.,;:!?\n\v\f\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= found[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p in inside:
                continue
            score, k = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def test_equals_counts_of_every_phrase(spark):
    rng = random.Random(4)
    words = ["New", "york", "CITY", "of", "the", "é", "a", "a", " x", "\x1cq", "日本"]
    rows = [(None, None), ("en", ""), ("en", " .. "), (None, "a a a a a a a a\ta a a"), ("de", "one two three four five six. " * 30)]
    for _ in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "! "]) for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    rows += rows[50:80]
    docs = spark.createDataFrame([(*r, 1, "c") for r in rows], "lang string, text string, times int, phrase string").repartition(3)
    for best, longest, least in ((2000, 5, 12), (7, 3, 2)):
        found = collocations.find_collocations(docs, best, longest, least)
        assert sorted(map(tuple, found.collect())) == expected(rows, best, longest, least)


def test_words_that_are_names_of_languages(spark):
    rows = [("de", "de en es de en"), ("en", "en de en de en de"), ("es", "es es en"), (None, "und de und")] * 3
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    assert sorted(map(tuple, collocations.find_collocations(docs, 100, 3, 2).collect())) == expected(rows, 100, 3, 2)


def test_products_beyond_64_bits(spark):
    counts = spark.createDataFrame([("en", "a", 1, 10**12), ("en", "b", 1, 10**12 + 1), ("en", "a b", 2, 10**11 + 7)], "lang string, phrase string, words int, times long")
    totals = spark.createDataFrame([("en", 10**14)], "lang string, n long")
    (row,) = collocations.score_phrases(counts, totals).collect()
    assert row.score == 1000 * (10**11 + 7) * 10**14 // (10**12 * (10**12 + 1))


def test_no_documents(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
