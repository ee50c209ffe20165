"""Message jobs compared with a plain-Python model over the odd-rows and small tables."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import model
from keyflow.plans import messages as P

FOLDERS = ["small", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    folder = request.getfixturevalue(request.param)
    return folder, model.messages(folder)


def _pos(r):
    return (r["topic"], r["partition"], r["offset"])


def test_parse_user_messages(spark, case):
    folder, msgs = case
    got = {_pos(r): r for r in P.parse_user_messages(spark, folder).collect()}
    assert set(got) == set(msgs)
    for pos, m in msgs.items():
        g = got[pos]
        assert ({f: g[f] for f in model.FIELDS}, g["corrupt"]) == (m["fields"], m["corrupt"]), m["text"]


def test_decode_message_values(spark, case):
    folder, msgs = case
    got = {_pos(r): r["text"] for r in P.decode_message_values(spark, folder).collect()}
    assert got == {p: m["text"] for p, m in msgs.items()}


def test_reject_samples(spark, case):
    folder, msgs = case
    places = defaultdict(list)
    for r in P.split_rejects(spark, folder).where("reason IS NOT NULL").collect():
        places[r["topic"], r["partition"], r["reason"], msgs[_pos(r)]["text"]].append(r["offset"])
    got = {(r["topic"], r["partition"], r["reason"], r["raw"]): tuple(r)[4:] for r in P.reject_samples_per_reason(spark, folder).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in places.items()}


def test_split_rejects_and_summary(spark, case):
    folder, msgs = case
    got = {_pos(r): (r["outcome"], r["reason"]) for r in P.split_rejects(spark, folder).collect()}
    exp = {p: ("accepted" if m["reason"] is None else "rejected", m["reason"]) for p, m in msgs.items()}
    assert got == exp
    summary = {r["reason"]: r["messages"] for r in P.reject_reason_summary(spark, folder).collect()}
    assert summary == dict(Counter(m["reason"] for m in msgs.values() if m["reason"]))


def test_dedupe_counts_copies(spark, case):
    folder, msgs = case
    got = {_pos(r): r["copies"] for r in P.dedupe_replayed_messages(spark, folder).collect()}
    assert got == {p: m["copies"] for p, m in msgs.items()}
    assert sum(got.values()) == len(model.load(folder, "user_messages"))


def test_clean_and_fill(spark, case):
    folder, msgs = case
    at = "2026-03-09 00:00:00"
    clean = {_pos(r): r for r in P.clean_user_messages(spark, folder, at=at).collect()}
    fill = {_pos(r): r for r in P.fill_unknown_partitions(spark, folder).collect()}
    for p, m in msgs.items():
        for c in ("country", "state", "city"):
            raw = m["fields"][c]
            assert fill[p][c] == ("unknown" if raw is None else raw)
            assert clean[p][c] == model.UNSAFE.sub("_", "unknown" if raw is None else raw)
        assert clean[p]["id"] == m["fields"]["id"] and clean[p]["address"] == m["fields"]["address"]
    assert len({r["ingestion_time"] for r in clean.values()}) == 1


def test_partition_paths_and_addresses(spark, case):
    folder, msgs = case
    acc = [m for m in msgs.values() if m["reason"] is None]
    parts = {tuple(model.clean(m["fields"][c]) for c in ("country", "state", "city")) for m in acc}
    got = {(r["country"], r["state"], r["city"]): r for r in P.derive_partition_path(spark, folder).collect()}
    assert set(got) == parts
    for (c, s, t), r in got.items():
        assert r["partition_path"] == f"{c}/{s}/{t}" and r["hive_path"] == f"country={c}/state={s}/city={t}"
    addr = {_pos(r): r["address"] for r in P.single_line_address(spark, folder).collect()}
    exp = {p: (None if m["fields"]["address"] is None else m["fields"]["address"].replace("\n", ", "))
           for p, m in msgs.items() if m["reason"] is None}
    assert addr == exp


def test_sanitize_values_and_collisions(spark, case):
    folder, msgs = case
    raw = defaultdict(set)
    for m in msgs.values():
        for c in ("country", "state", "city"):
            if m["fields"][c] is not None:
                raw[c].add(m["fields"][c])
    for g in model.load(folder, "geography"):
        for c in ("country", "state", "city"):
            raw[c].add(g[c])
    got = {r["raw"]: r["clean"] for r in P.sanitize_partition_values(spark, folder).collect()}
    allraw = set().union(*raw.values())
    assert got == {v: model.UNSAFE.sub("_", v) for v in allraw}
    groups = defaultdict(set)
    for c, vals in raw.items():
        for v in vals:
            groups[(c, model.UNSAFE.sub("_", v))].add(v)
    exp = {k: sorted(v, key=lambda s: s.encode("utf-8")) for k, v in groups.items() if len(v) >= 2}
    got = {(r["field"], r["clean"]): (list(r["raw_values"]), r["n"]) for r in P.sanitize_collisions(spark, folder).collect()}
    assert got == {k: (v, len(v)) for k, v in exp.items()}


def test_unknown_geography(spark, case):
    folder, msgs = case
    known = {tuple(model.clean(g[c]) for c in ("country", "state", "city")) for g in model.load(folder, "geography")}
    per = defaultdict(lambda: [0, set()])
    for m in msgs.values():
        if m["reason"] is None:
            k = tuple(model.clean(m["fields"][c]) for c in ("country", "state", "city"))
            if k not in known:
                per[k][0] += 1
                per[k][1].add(m["fields"]["id"])
    got = {(r["country"], r["state"], r["city"]): (r["messages"], r["ids"]) for r in P.unknown_geography_records(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in per.items()}


def test_out_of_order(spark, case):
    folder, msgs = case
    by_part = defaultdict(list)
    for p, m in msgs.items():
        by_part[p[:2]].append((p[2], m["row"]["timestamp"]))
    exp = {}
    for tp, rows in by_part.items():
        best = None
        for off, ts in sorted(rows):
            if best is not None and ts < best:
                exp[(*tp, off)] = int((best - ts).total_seconds() * 1_000_000)
            best = ts if best is None or ts > best else best
    got = {_pos(r): r["behind_us"] for r in P.out_of_order_messages(spark, folder).collect()}
    assert got == exp


def test_late_messages_across_offset_ranges(spark):
    # Made-up offsets spanning several ranges: the running maximum must carry across ranges.
    rows = [("t", 0, o, ts) for o, ts in [(0, 10), (5, 50), (70000, 20), (70001, 60), (200000, 55), (200001, 70)]]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts_us long").withColumn(
        "timestamp", F.timestamp_micros("ts_us"))
    got = {r["offset"]: r["behind_us"] for r in P.late_messages(df, range_width=1 << 16).collect()}
    assert got == {70000: 30, 200000: 5}


def test_field_profile_keeps_single_values(spark, scratch):
    """Equal values meet as rows of one value, not as records with a column for every field."""
    # Messages made up for this test, the last one broken on purpose.
    values = [(b'{"id": "a", "city": " "}', 0), (b'{"id": "b", "city": ""}', 1), (b'{"id": "b"}', 2), (b"{", 3)]
    columns = "value binary, offset long, topic string, partition int"
    spark.createDataFrame([(v, o, "t", 0) for v, o in values], columns).write.parquet(f"{scratch}/user_messages.parquet")
    profile = P.field_null_profile(spark, scratch)
    rows = {r.field: tuple(r)[1:] for r in profile.collect()}
    assert (rows["id"], rows["city"], rows["dob"]) == ((0, 0, 0, 2), (1, 1, 1, 2), (3, 0, 0, 0))
    assert "gid" not in profile._jdf.queryExecution().executedPlan().toString()


def test_field_null_profile(spark, case):
    folder, msgs = case
    acc = [m["fields"] for m in msgs.values() if m["reason"] is None]
    got = {r["field"]: r for r in P.field_null_profile(spark, folder).collect()}
    for f in model.FIELDS:
        vals = [a[f] for a in acc]
        assert got[f]["nulls"] == sum(v is None for v in vals)
        assert got[f]["empties"] == sum(v == "" for v in vals)
        assert got[f]["blanks"] == sum(v is not None and v != "" and v.strip() == "" for v in vals)
        assert got[f]["distinct_values"] == len({v for v in vals if v is not None})


def test_schema_drift(spark, case):
    folder, msgs = case
    names = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    expected = Counter()
    for m in msgs.values():
        if m["corrupt"] or m["text"] is None or not m["text"].strip():
            continue
        try:
            record = json.loads(m["text"])
        except ValueError:
            record = model._single_quoted(m["text"])
        expected.update((f, names[type(v)], f in model.FIELDS) for f, v in record.items())
    got = P.schema_drift_report(spark, folder).collect()
    assert {(r.field, r.type, r.declared): r.messages for r in got} == expected and len(got) == len(expected)


def test_hottest_keys(spark, case):
    folder, msgs = case
    counts = Counter(m["fields"]["id"] for m in msgs.values() if m["reason"] is None)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = [(r["id"], r["messages"], r["rank"]) for r in P.hottest_keys(spark, folder).orderBy("rank").collect()]
    assert got == [(k, n, i + 1) for i, (k, n) in enumerate(top)]


def test_message_reconciliation(spark, case):
    folder, msgs = case
    raw = Counter((r["topic"], r["partition"]) for r in model.load(folder, "user_messages"))
    got = {(r["topic"], r["partition"]): r for r in P.message_reconciliation(spark, folder).collect()}
    assert set(got) == set(raw)
    for tp, r in got.items():
        mine = [m for p, m in msgs.items() if p[:2] == tp]
        acc = [m for m in mine if m["reason"] is None]
        assert r["copies"] == raw[tp] and r["messages"] == len(mine)
        assert (r["accepted"], r["rejected"]) == (len(acc), len(mine) - len(acc))
        assert r["ids"] == len({m["fields"]["id"] for m in acc})
        assert r["accepted"] + r["rejected"] == r["messages"] <= r["copies"]


def test_approx_distinct_users(spark, case):
    folder, msgs = case
    ids = defaultdict(set)
    for m in msgs.values():
        if m["reason"] is None:
            ids[tuple(model.clean(m["fields"][c]) for c in ("country", "state", "city"))].add(m["fields"]["id"])
    got = {(r["country"], r["state"], r["city"]): r["approx_ids"] for r in P.approx_distinct_users_per_partition(spark, folder).collect()}
    assert set(got) == set(ids)
    for k, v in ids.items():
        n = len(v)
        assert got[k] == n if n <= 20 else abs(got[k] - n) <= 0.05 * n
