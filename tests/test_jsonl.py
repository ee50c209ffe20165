"""JSON Lines exports: judging lines, bulk load, rejects, publishing and writing."""

import json
import os

from keyflow import storage
from keyflow.plans import exports, views
from keyflow.schema import LINE_SCHEMA, RECORD_FIELDS
from keyflow.sources import jsonl
from keyflow.table import KeyedTable

# Made-up export lines for the test: a byte-order mark, CR endings, blanks, bad JSON, no id.
LINES = [
    ("f1", 1, '﻿{"id":"a","city":"X Y","state":null,"country":"C"}\r'),
    ("f1", 2, "   "),
    ("f1", 3, ""),
    ("f1", 4, '{"id":"a","city":"X Y","country":"C","firstname":"later"}'),
    ("f1", 5, '{"id":"b","city":"","country":"C"'),
    ("f1", 6, '{"ID":"c"}'),
    ("f2", 1, "[1,2]"),
    ("f2", 2, "{'id':'d','city':'Q'}"),
    ("f2", 3, '{"id":"","city":"Q"}'),
    ("f0", 9, '{"id":"a","city":"X Y","country":"C","firstname":"earliest"}'),
]


def test_classify_and_reject_lines(spark):
    lines = spark.createDataFrame(LINES, LINE_SCHEMA)
    rej = sorted((r["file"], r["line_number"], r["reason"], r["raw"]) for r in jsonl.rejected_lines(lines).collect())
    assert rej == [("f1", 5, "malformed", LINES[4][2]), ("f1", 6, "missing_key", LINES[5][2]),
                   ("f2", 1, "malformed", "[1,2]"), ("f2", 3, "missing_key", LINES[8][2])]
    acc = sorted((r["file"], r["line_number"]) for r in jsonl.accepted_lines(lines).collect())
    assert acc == [("f0", 9), ("f1", 1), ("f1", 4), ("f2", 2)]


def test_bulk_load_last_line_wins(spark, scratch):
    lines = spark.createDataFrame(LINES, LINE_SCHEMA)
    table = KeyedTable(spark, f"{scratch}/t")
    got = {(r["id"], r["country"], r["state"], r["city"]): r["firstname"] for r in exports.load_lines(lines, table).collect()}
    assert got == {("a", "C", "unknown", "X_Y"): "later", ("d", "unknown", "unknown", "Q"): None}


def test_read_lines_numbers_lines(spark, scratch):
    path = f"{scratch}/in"
    os.makedirs(path)
    with open(f"{path}/a.jsonl", "w") as f:
        f.write("\n".join(f'{{"id":"{i}"}}' for i in range(1, 2001)) + "\n")
    got = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # force several splits of one file
    try:
        rows = jsonl.read_lines(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", got)
    assert sorted((r["line_number"], r["line"]) for r in rows) == [(i, f'{{"id":"{i}"}}') for i in range(1, 2001)]


def test_jobs_over_exports(spark, odd):
    lines = spark.read.parquet(f"{odd}/user_lines.parquet")
    acc = jsonl.accepted_lines(lines)
    n_acc = acc.count()
    msgs = exports.publish_jsonl_to_topic(spark, odd).collect()
    assert len(msgs) == n_acc and all(m["key"] is None for m in msgs)
    parsed = sorted((tuple(json.loads(bytes(m["value"]).decode())[f] for f in RECORD_FIELDS) for m in msgs), key=repr)
    assert parsed == sorted((tuple(r[f] for f in RECORD_FIELDS) for r in acc.collect()), key=repr)
    rej = exports.jsonl_rejects(spark, odd).count()
    skipped = jsonl.classify_lines(lines).where("skipped").count()
    assert n_acc + rej + skipped == lines.count()
    loaded = exports.bulk_load_jsonl(spark, odd).collect()
    assert len({(r["id"], r["country"], r["state"], r["city"]) for r in loaded}) == len(loaded)


def test_write_users_jsonl(spark, odd, scratch):
    snap = views.read_snapshot_view(spark, odd)
    out = f"{scratch}/export"
    jsonl.write_jsonl(snap, out, rows_per_file=100)
    files = storage.file_sizes(spark, out)
    for path, _ in files:
        with open(path.replace("file:", ""), encoding="utf-8") as f:
            lines = f.read().splitlines()
        assert len(lines) <= 100
        for line in lines:
            assert set(json.loads(line)) == set(RECORD_FIELDS)
    back = sorted((tuple(r) for r in exports.write_users_jsonl(spark, odd).collect()), key=repr)
    assert back == sorted((tuple(r[f] for f in RECORD_FIELDS) for r in snap.collect()), key=repr)


def test_export_jobs_match_python_model(spark, odd):
    import model

    rej, acc = {}, {}
    for r in model.load(odd, "user_lines"):
        t = r["line"]
        t = t[1:] if t.startswith("﻿") else t
        t = t[:-1] if t.endswith("\r") else t
        if t.strip(" \t\r\n") == "":
            continue
        fields, corrupt = model.parse(t)
        why = model.reason(fields, corrupt)
        if why:
            rej[(r["file"], r["line_number"])] = (r["line"], why)
        else:
            acc[(r["file"], r["line_number"])] = fields
    got = {(r["file"], r["line_number"]): (r["raw"], r["reason"]) for r in exports.jsonl_rejects(spark, odd).collect()}
    assert got == rej
    newest = {}
    for _, f in sorted(acc.items()):
        newest[(f["id"], model.clean(f["country"]), model.clean(f["state"]), model.clean(f["city"]))] = f
    loaded = {(r["id"], r["country"], r["state"], r["city"]): r for r in exports.bulk_load_jsonl(spark, odd).collect()}
    assert set(loaded) == set(newest)
    for k, f in newest.items():
        assert all(loaded[k][c] == f[c] for c in RECORD_FIELDS if c not in ("country", "state", "city"))
        assert loaded[k]["partition_path"] == "/".join(k[1:])
