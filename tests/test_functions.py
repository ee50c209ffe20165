"""Column functions: JSON parsing, partition-value cleaning, codecs."""

import json

import pytest
from pyspark.sql import functions as F

from keyflow.functions.records import encode_record, parse_record, reject_reason, strip_line
from keyflow.functions.text import clean_partition_value, decode_utf8, fill_unknown, sanitize, single_line
from keyflow.schema import RECORD_FIELDS

PARSE_CASES = [
    ('{"id":"a","zipcode":"01"}', "a", "01", False),
    ('{"id":7,"zipcode":1.50}', "7", "1.5", False),
    ('{"id":"a","zipcode":true}', "a", "true", False),
    ('{"id":"a","zipcode":{"k": [1, 2]}}', "a", '{"k":[1,2]}', False),
    ('{"id":"a","x":1}', "a", None, False),
    ('{"id":"a","id":"b"}', "b", None, False),
    ("{'id':'a'}", "a", None, False),
    ('{"ID":"a"}', None, None, False),
    ("{}", None, None, False),
    ('{"id":"a","zipcode":', None, None, True),
    ("nope", None, None, True),
    ('[{"id":"a"}]', None, None, True),
    ("null", None, None, True),
    ("", None, None, False),
    ("   ", None, None, False),
    (None, None, None, False),
]


@pytest.mark.parametrize("text,id_,zipcode,corrupt", PARSE_CASES)
def test_parse_record(spark, text, id_, zipcode, corrupt):
    df = spark.createDataFrame([(text,)], "t string").select(parse_record("t").alias("p"))
    row = df.select("p.id", "p.zipcode", "p.corrupt").collect()[0]
    assert (row["id"], row["zipcode"], row["corrupt"]) == (id_, zipcode, corrupt)


def test_reject_reasons(spark):
    texts = ['{"id":"a"}', '{"id":""}', '{"id":"  "}', "{}", "[1]", None, "", '{"id":12}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["r"] for r in df.select(reject_reason(parse_record("t")).alias("r")).collect()]
    assert got == [None, "missing_key", None, "missing_key", "malformed", "missing_key", "missing_key", None]


SANITIZE_CASES = [
    (None, "unknown", "unknown"),
    ("", "", "unknown"),
    (" ", "_", "_"),
    ("Tamil Nadu", "Tamil_Nadu", "Tamil_Nadu"),
    ("Hubli-Dharwad", "Hubli-Dharwad", "Hubli-Dharwad"),
    ("St. Louis", "St__Louis", "St__Louis"),
    ("Winston–Salem", "Winston_Salem", "Winston_Salem"),
    ("São Paulo", "S_o_Paulo", "S_o_Paulo"),
    ("a\U0001F600b", "a_b", "a_b"),
    ("a/b", "a_b", "a_b"),
    ("007", "007", "007"),
]


@pytest.mark.parametrize("raw,filled_clean,stored", SANITIZE_CASES)
def test_partition_value_cleaning(spark, raw, filled_clean, stored):
    df = spark.createDataFrame([(raw,)], "v string")
    row = df.select(sanitize(fill_unknown("v")).alias("a"), clean_partition_value("v").alias("b")).collect()[0]
    assert row["a"] == filled_clean
    assert row["b"] == stored


def test_sanitize_laws(spark):
    vals = ["St. X", "Ærøvia", "Velmar Cove \U0001F600", "a\tb", "x--y__z"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    rows = df.select("v", sanitize("v").alias("c"), sanitize(sanitize("v")).alias("cc")).collect()
    for r in rows:
        assert len(r["c"]) == len(r["v"])  # one output character per code point
        assert r["c"] == r["cc"]  # idempotent


def test_decode_utf8_replaces_invalid_bytes(spark):
    raw = [b"ab\xffc\xe2\x82d\xc3", b"\xef\xbb\xbfhi", b"", None]
    df = spark.createDataFrame([(bytearray(b) if b is not None else None,) for b in raw], "b binary")
    got = [r["t"] for r in df.select(decode_utf8("b").alias("t")).collect()]
    assert got == [b.decode("utf-8", "replace") if b is not None else None for b in raw]


def test_single_line(spark):
    df = spark.createDataFrame([("a\nb\r\nc",), (None,)], "a string")
    assert [r[0] for r in df.select(single_line("a")).collect()] == ["a, b\r, c", None]


def test_strip_line(spark):
    df = spark.createDataFrame([("﻿{}\r",), ("{}",), ("﻿﻿x",)], "l string")
    assert [r[0] for r in df.select(strip_line("l")).collect()] == ["{}", "{}", "﻿x"]


def test_encode_record_round_trip(spark):
    # Made-up records for the test: unicode, line feeds, NULLs and long text.
    rec = {f: None for f in RECORD_FIELDS}
    rec.update(id="k1", firstname="林佳", address="12 Lake Rd\nBlock 4" + "x" * 3000, zipcode="007")
    df = spark.createDataFrame([tuple(rec[f] for f in RECORD_FIELDS)], ", ".join(f"{f} string" for f in RECORD_FIELDS))
    text = df.select(encode_record().alias("j")).collect()[0]["j"]
    assert json.loads(text) == rec
    back = df.select(encode_record().alias("j")).select(parse_record("j").alias("p")).select("p.*").collect()[0]
    assert {f: back[f] for f in RECORD_FIELDS} == rec


def test_text_after_the_object_is_malformed(spark):
    from keyflow.functions.records import parse_record

    good = ['{"id":"a"}', ' {"id":"a"}\n', "{'id':'a'}", "", "  "]
    bad = ['{"id":"a"} junk', '{"id":"a"}{"id":"b"}', '{"id":"a"},{"id":"b"}', '[{"id":"a"}]', '{"id":"a"}]', "null", "5", '"x"', '{"id":"a"', '{"id":"a"},{"_end":"1"}]']
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string").select("text", parse_record("text").alias("p")).collect()
    assert {r.text for r in rows if r.p.corrupt} == set(bad)
