"""All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re
import time

import pytest

from keyflow.llm import personal_data

PLAIN_FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, form in PLAIN_FORMS.items() for m in re.finditer(form, text or "") if valid(k, m.group())]


def card(rng, digits=16):
    body = "".join(str(rng.randrange(10)) for _ in range(digits - 1))
    return next(body + str(d) for d in range(10) if luhn(body + str(d)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    parts = ["a", "x@", "@", "me@site.org", "é🙂", ".", "-", " ", "+", "+4", "(0)", "12", "255", "256", "0", "007.", "1.2.3.4", "%", "\n", "555-0100", "+1 (555) 010-0199"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(1500)]
    made += ["pay " + card(rng, rng.choice([13, 16, 19])) + " now" for _ in range(40)]
    return [None, "", *made, *made[:10]]


def test_certain_forms_equal_plain_matching(spark, texts, scratch):
    rows = [(i, t, "k", 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, kind string, row int").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in personal_data.document_personal_data(spark, scratch).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = expected(text)
        row = found[i]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), repr(text)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in spans) for k in PLAIN_FORMS]
        assert set(spans) <= set(row.spans.split(","))


def test_words_in_front_reveal_other_identifiers(spark):
    rng = random.Random(7)
    rows = [f"Hello. Please call +1 555 {rng.randrange(1000000, 9999999)} today." for _ in range(40)]
    rows += [f"Write to someone{i}@example.org soon." for i in range(40)]
    rows += [f"The order {rng.randrange(10**8, 10**9)} was sent." for _ in range(40)]
    new = ["Or please call 030 9018 2300 at night.", "Just write to jo.doe [at] example [dot] net please.", "See order 123456789 again."]
    docs = spark.createDataFrame(list(enumerate(rows + new)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, s.value) for s in found[120]] == [("phone", "030 9018 2300")]
    assert [(s.kind, s.value) for s in found[121]] == [("email", "jo.doe [at] example [dot] net")]
    assert found[122] == [] and not any(s.discovered for i in range(80) for s in found[i])


def test_long_runs_take_linear_time(spark):
    runs = ["a" * 10**6, "1" * 10**6, "a@b" + ".c" * 10**5, "+1" + "(" * 10**6, "1.2.3." * 10**5, "1-" * 10**5, "a%b@c" * 10**5]
    docs = spark.createDataFrame(list(enumerate(runs)), "doc_id long, text string")
    begin = time.time()
    assert personal_data.find_personal_data(docs).count() == len(runs)
    assert time.time() - begin < 60


def test_no_documents(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id string, text string")).count() == 0
