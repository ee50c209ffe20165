"""The keyed table: upsert semantics, compaction, views, expiry and file sizing.

Versions follow one small scenario, made up for the test: an insert, an in-batch duplicate, an
update that nulls a field, a rejected row, an empty batch, a partition move and a NULL city.
"""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators import versions as V
from keyflow.plans import stored, upkeep
from keyflow.schema import TABLE_COLUMNS, TABLE_SCHEMA
from keyflow.table import KeyedTable

T0 = dt.datetime(2026, 3, 1)


def _row(batch, seq, id_, city, first):
    return (id_, first, "L", "e", "p", "2000-01-01", "addr", city, "S", "00001", "C",
            T0 + dt.timedelta(seconds=10 * batch), batch, seq)


SCENARIO = [
    _row(0, 0, "a", "X", "a1"),
    _row(0, 1, "a", "X", "a2"),
    _row(0, 2, "b", "X", "b1"),
    _row(1, 3, "b", "X", None),
    _row(3, 5, "a", "Y", "a3"),
    _row(3, 6, "c", "unknown", "c1"),
]


def _df(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMA)


def _triples(df):
    return sorted((r["id"], r["city"], r["firstname"]) for r in df.collect())


def test_upsert_scopes(spark):
    empty = _df(spark, [])
    changes = _df(spark, SCENARIO)
    assert _triples(V.upsert(empty, changes)) == [("a", "X", "a2"), ("a", "Y", "a3"), ("b", "X", None), ("c", "unknown", "c1")]
    assert _triples(V.upsert(empty, changes, scope="global")) == [("a", "Y", "a3"), ("b", "X", None), ("c", "unknown", "c1")]
    read_opt = V.read_optimized(empty, changes, last_compacted=1)
    assert _triples(read_opt) == [("a", "X", "a2"), ("b", "X", None)]


def test_upsert_is_idempotent_and_stepwise(spark):
    empty = _df(spark, [])
    changes = _df(spark, SCENARIO)
    once = V.upsert(empty, changes)
    twice = V.upsert(once, changes)
    steps = empty
    for b in (0, 1, 3):
        steps = V.upsert(steps, changes.where(F.col("batch_id") == b))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == sorted(map(tuple, steps.collect()))


def test_table_batches_compaction_and_views(spark, scratch):
    t = KeyedTable(spark, f"{scratch}/users")
    t.write_base(_df(spark, []), 0)
    total = 0
    for b, rows in enumerate([[SCENARIO[0], SCENARIO[1], SCENARIO[2]], [SCENARIO[3]], [SCENARIO[4], SCENARIO[5]]], start=1):
        df = _df(spark, rows).withColumn("batch_id", F.lit(b).cast("long"))
        t.write_changes(V.latest_per_key(df, t.identity), b)
        total += len(rows)
        t.write_report({"rows": len(rows), "rejects": 0, "partitions": 1, "total": total, "ingestion_time": T0}, b)
        t.maybe_compact()
    assert t.last_compaction() == 2
    assert _triples(t.read_optimized()) == [("a", "X", "a2"), ("b", "X", None)]
    assert _triples(t.read_snapshot()) == [("a", "X", "a2"), ("a", "Y", "a3"), ("b", "X", None), ("c", "unknown", "c1")]
    before = sorted(map(tuple, t.read_snapshot().collect()))
    assert t.compact() == 3
    assert t.compact() is None  # nothing pending: a second run changes nothing
    assert sorted(map(tuple, t.read_snapshot().collect())) == before
    assert sorted(map(tuple, t.read_optimized().collect())) == before
    # Only the touched partition got the new version; the other keeps its earlier one.
    status = {(r["kind"], r["city"], r["version"]): r["status"] for r in t.version_status(keep=2).collect()}
    assert status[("base", "Y", 3)] == "retained" and status[("base", "X", 2)] == "retained"
    # Batch 1 is folded into version 2, which is retained, so its change rows are obsolete.
    assert status[("changes", "X", 1)] == "obsolete"


def test_global_scope_table_moves_record(spark, scratch):
    t = KeyedTable(spark, f"{scratch}/users", scope="global")
    t.write_base(_df(spark, SCENARIO[:3]), 0)
    df = _df(spark, [SCENARIO[4]]).withColumn("batch_id", F.lit(1).cast("long"))
    t.write_changes(df, 1)
    t.write_report({"rows": 1, "rejects": 0, "partitions": 1, "total": 1, "ingestion_time": T0}, 1)
    assert _triples(t.read_snapshot()) == [("a", "Y", "a3"), ("b", "X", "b1")]
    t.compact()
    assert _triples(t.read_optimized()) == [("a", "Y", "a3"), ("b", "X", "b1")]


def test_uncommitted_batch_is_invisible(spark, scratch):
    t = KeyedTable(spark, f"{scratch}/users")
    t.write_base(_df(spark, []), 0)
    t.write_changes(_df(spark, [SCENARIO[0]]).withColumn("batch_id", F.lit(1).cast("long")), 1)
    assert t.read_snapshot().count() == 0  # no report row: the batch is not committed
    t.write_report({"rows": 1, "rejects": 0, "partitions": 1, "total": 1, "ingestion_time": T0}, 1)
    assert t.read_snapshot().count() == 1


def test_rewrite_small_files_keeps_rows(spark, scratch):
    t = KeyedTable(spark, f"{scratch}/users")
    rows = [_row(0, i, f"k{i}", "X" if i % 2 else "Y", f"n{i}") for i in range(40)]
    # Four tasks without the writer's rebalancing: each partition gets several small files.
    placed = _df(spark, rows).withColumn("piece", t._piece(0, 0)).repartition(4)
    t._writer(placed).partitionBy("country", "state", "city", "piece").parquet(f"{t.base_dir}/through=0/rev=0")
    t.record_partitions(0, 0)
    before = sorted(map(tuple, t.read_optimized().collect()))
    files_before = t.base_files().groupBy("city").count().collect()
    assert all(r["count"] > 1 for r in files_before)
    report = {r["city"]: r for r in t.rewrite_small_files(target_bytes=1 << 27).collect()}
    assert sorted(map(tuple, t.read_optimized().collect())) == before
    assert all(r["files_after"] == 1 for r in report.values())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", "c"]), st.sampled_from(["X", "Y"])), min_size=1, max_size=12))
def test_latest_matches_dictionary_model(spark, versions):
    rows = [_row(b, i, k, city, f"v{i}") for i, (b, k, city) in enumerate(versions)]
    model = {}
    for r in rows:
        ident = (r[0], r[10], r[8], r[7])
        if ident not in model or (r[11], r[12], r[13]) > (model[ident][11], model[ident][12], model[ident][13]):
            model[ident] = r
    got = V.latest_per_key(_df(spark, rows), V.identity_columns()).select(*TABLE_COLUMNS).collect()
    assert sorted(tuple(g) for g in got) == sorted(model.values())


@settings(max_examples=3, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["X", "Y", "Z"])),
                         min_size=1, max_size=4), min_size=1, max_size=5))
def test_table_laws_over_random_batches(spark, batches):
    import tempfile

    t = KeyedTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/users")
    t.write_base(_df(spark, []), 0)
    model, seq, total = {}, 0, 0
    for b, rows in enumerate(batches, start=1):
        data = []
        for key, city in rows:
            seq += 1
            r = _row(b, seq, key, city, f"v{seq}")
            data.append(r)
            model[(key, city)] = r  # later rows of a batch have greater seq and win
        df = _df(spark, data).withColumn("batch_id", F.lit(b).cast("long"))
        t.write_changes(V.latest_per_key(df, t.identity), b)
        total += len(data)
        t.write_report({"rows": len(data), "rejects": 0, "partitions": 1, "total": total, "ingestion_time": T0}, b)
        t.maybe_compact()
        snap = sorted(tuple(r) for r in t.read_snapshot().select(*TABLE_COLUMNS).collect())
        assert snap == sorted(model.values())
        if b % 2 == 0:
            assert sorted(tuple(r) for r in t.read_optimized().select(*TABLE_COLUMNS).collect()) == snap
    def norm(path):
        return "/" + path.split(":", 1)[-1].lstrip("/")

    files = [r[0] for r in t.read_optimized().select(F.col("_metadata.file_path")).distinct().collect()]
    read_dirs = {norm(f.rsplit("/", 1)[0]) for f in files}
    obsolete = {norm(r["path"]) for r in t.obsolete_folders(keep=1).collect()}
    assert not (read_dirs & obsolete)
    last = t.last_compaction() or 0
    assert not any(o.endswith(f"batch_id={b}") for o in obsolete for b in range(last + 1, len(batches) + 1))


def test_unusual_partition_values_survive(spark, scratch):
    t = KeyedTable(spark, f"{scratch}/users")
    cities = ["", "G:J", "50%", "a/b c=d", None]
    t.write_base(_df(spark, [_row(0, i, f"k{i}", city, "n") for i, city in enumerate(cities)]), 0)
    stored = {r["id"]: r["city"] for r in t.read_optimized().collect()}
    assert stored == {"k0": "unknown", "k1": "G:J", "k2": "50%", "k3": "a/b c=d", "k4": None}
    change = _df(spark, [_row(1, 9, "new", None, "n")])
    t.write_changes(change, 1)
    t.write_report({"rows": 1, "rejects": 0, "partitions": 1, "total": 1, "ingestion_time": T0}, 1)
    t.compact()
    assert {r["id"] for r in t.read_optimized().collect()} == {"k0", "k1", "k2", "k3", "k4", "new"}


def test_rewritten_files_stay_near_the_target(spark, scratch):
    t = KeyedTable(spark, f"{scratch}/users")
    rows = spark.range(60_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("id"), *[F.sha2(F.concat(F.lit(c), F.col("id")), 256).alias(c) for c in ("firstname", "email")],
        F.when(F.col("id") % 3 == 0, "X").otherwise("Y").alias("city"), F.lit("S").alias("state"), F.lit("C").alias("country"),
        *[F.lit(None).cast(TABLE_SCHEMA[c].dataType).alias(c) for c in ("lastname", "phone", "dob", "address", "zipcode", "ingestion_time", "batch_id", "seq")],
    )
    placed = rows.select(*TABLE_COLUMNS, t._piece(0, 0).alias("piece")).repartition(12)
    t._writer(placed).partitionBy("country", "state", "city", "piece").parquet(f"{t.base_dir}/through=0/rev=0")
    t.record_partitions(0, 0)
    target = 2_000_000
    t.rewrite_small_files(target)
    sizes = [r["bytes"] for r in t.base_files().collect()]
    assert len(sizes) > 3 and max(sizes) < 1.3 * target
    assert t.read_optimized().count() == 60_000


def test_stats_are_stored_with_the_table(spark, scratch):
    t = KeyedTable(spark, f"{scratch}/users", stats_columns=["firstname", "email"])
    t.write_base(_df(spark, []), 0)
    df = _df(spark, SCENARIO[:3]).withColumn("batch_id", F.lit(1).cast("long"))
    t.write_changes(V.latest_per_key(df, t.identity), 1)
    t.write_report({"rows": 3, "rejects": 0, "partitions": 1, "total": 3, "ingestion_time": T0}, 1)
    t.compact()
    stats = spark.read.parquet(t.stats_dir).collect()
    assert sum(r["rows"] for r in stats) == t.read_optimized().count() == 2
    # Both rows (a: a2, b: b1) live in partition X, one file: its minimum firstname is a2.
    assert [(r["city"], r["firstname_min"], r["firstname_max"]) for r in stats] == [("X", "a2", "b1")]


def _commit(t, spark, batch, rows):
    df = _df(spark, rows).withColumn("batch_id", F.lit(batch).cast("long"))
    t.write_changes(df, batch)
    t.write_report({"rows": len(rows), "rejects": 0, "partitions": 1, "total": 1, "ingestion_time": T0}, batch)


def _files_opened(df):
    """How many files the base scan of a query opens, from Spark's own metrics."""
    df._jdf.queryExecution().executedPlan().executeCollect()
    plans, found = [df._jdf.queryExecution().executedPlan()], []
    while plans:
        plan = plans.pop()
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif name == "FileSourceScanExec":
            if "piece" in plan.output().toString() and "firstname" in plan.output().toString():
                found.append(plan.metrics().apply("numFiles").value())
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
    return sum(found)


@pytest.mark.parametrize("scope", ["partition", "global"])
def test_shared_views_show_later_batches_in_other_sessions(spark, scratch, scope):
    t = KeyedTable(spark, f"{scratch}/users", scope=scope)
    t.publish_views(("u", "u_rt", "u_ro"), database="default")
    other = spark.newSession()
    assert other.table("u_ro").count() == other.table("u").count() == 0
    t.write_base(_df(spark, [_row(0, 0, "a", "007", "a1"), _row(0, 1, "b", "X", "b1")]), 0)
    assert _triples(other.table("u_ro")) == [("a", "007", "a1"), ("b", "X", "b1")]
    _commit(t, spark, 1, [_row(1, 2, "b", "X", "b2"), _row(1, 3, "c", "new", "c1")])
    t.write_changes(_df(spark, [_row(2, 4, "d", "X", "d1")]), 2)  # not committed
    assert _triples(other.table("u")) == _triples(t.read_snapshot()) == [("a", "007", "a1"), ("b", "X", "b2"), ("c", "new", "c1")]
    t.compact()
    assert _triples(other.table("u_ro")) == _triples(other.table("u_rt")) == _triples(t.read_optimized())
    assert other.table("u").columns == [*TABLE_COLUMNS, "partition_path"]


def test_compaction_rewrites_only_changed_buckets(spark, scratch):
    t = KeyedTable(spark, f"{scratch}/users", buckets=4)
    t.write_base(_df(spark, [_row(0, i, f"k{i}", "X" if i % 2 else "Y", "n") for i in range(60)]), 0)
    before = {r["file"] for r in t.base_files().collect()}
    _commit(t, spark, 1, [_row(1, 99, "k3", "X", "changed")])
    t.compact()
    after = {r["file"] for r in t.base_files().collect()}
    assert len(before) == len(after) == 8 and len(before - after) == 1
    assert {r["firstname"] for r in t.read_optimized().where("id = 'k3'").collect()} == {"changed"}
    assert t.read_optimized().count() == 60 and t.compact() is None


def test_reads_open_only_current_files_and_old_ones_can_go(spark, scratch):
    t = KeyedTable(spark, f"{scratch}/users")
    t.write_base(_df(spark, [_row(0, i, f"k{i}", city, "n") for i, city in enumerate("XYZ")]), 0)
    for batch, city in enumerate("XYXX", start=1):
        _commit(t, spark, batch, [_row(batch, 10 + batch, "new", city, f"n{batch}")])
        t.compact()
    views = _triples(t.read_optimized()), _triples(t.read_snapshot())
    files = len(spark.read.parquet(t.base_dir).inputFiles())
    assert files == 7 and _files_opened(t.read_optimized()) == 3
    assert _files_opened(t.read_optimized().where("city = 'X'")) == 1
    t.publish_views()
    assert _files_opened(spark.table("users_ro")) == 3
    assert KeyedTable(spark, t.root).clean(keep=1) == {}  # another run's files stay
    assert t.clean(keep=1) == {"base": 4, "changes": 4}  # four superseded pieces and four folded batches
    assert len(spark.read.parquet(t.base_dir).inputFiles()) == 3 + 1  # and one that only holds the columns
    assert (_triples(t.read_optimized()), _triples(t.read_snapshot())) == views
    fresh = KeyedTable(spark, t.root)
    assert (_triples(fresh.read_optimized()), _triples(fresh.read_snapshot())) == views


def test_shared_tables_and_bucketed_compaction_over_input_tables(spark, scratch):
    _df(spark, [SCENARIO[0], SCENARIO[2]]).write.parquet(f"{scratch}/user_base.parquet")
    _df(spark, [SCENARIO[3], *SCENARIO[4:], SCENARIO[5]]).write.parquet(f"{scratch}/user_changes.parquet")
    got = upkeep.bucketed_compaction(spark, scratch).collect()
    assert sorted((r.id, r.city, r.firstname, r.base_version) for r in got if r.id != "a") == [("b", "X", None, 1), ("c", "unknown", "c1", 3)]
    assert sorted((r.city, r.firstname) for r in got if r.id == "a") == [("X", "a1"), ("Y", "a3")]
    assert all(0 <= r.bucket < 8 for r in got)
    rows = [(r["name"], r.city, r["rows"]) for r in stored.register_shared_tables(spark, scratch).collect()]
    current = [("X", 2), ("Y", 1), ("unknown", 1)]
    assert sorted(rows) == sorted((name, *x) for name in ("users", "users_rt", "users_ro") for x in current)


def test_large_pieces_stay_spread_over_tasks(spark, scratch):
    """Rows meet what is known about their piece by broadcast, never by sending a piece to one task."""
    _input_tables(spark, scratch, [_row(0, i, f"k{i}", "X", "n") for i in range(9)], [_row(1, 10, "k1", "X", "m")])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = upkeep.bucketed_compaction(spark, scratch)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 2
        assert rows.where("firstname = 'm' and base_version = 1").count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _input_tables(spark, folder, base, changes):
    _df(spark, base).write.parquet(f"{folder}/user_base.parquet")
    _df(spark, changes).write.parquet(f"{folder}/user_changes.parquet")


def test_cleaning_keeps_what_versions_and_pending_batches_need(spark, scratch):
    cities = ["X", "Y", "X", "X", "Z", "X", "Y", "X", "Z"]
    changes = [_row(2 * b, 10 + b, f"k{b % 3}", city, f"n{b}") for b, city in enumerate(cities, start=1)]
    _input_tables(spark, scratch, [_row(0, i, f"k{i}", city, "n") for i, city in enumerate("XY")], [*changes, changes[0]])
    got = [tuple(r) for r in upkeep.auto_clean_table(spark, scratch).orderBy("batch_id").collect()]
    base, log, expected = {"X": [0], "Y": [0]}, [], []
    for b, city in enumerate(cities, start=1):
        log.append((2 * b, city))
        deleted = 0
        if b % 2 == 0:
            for c in {c for v, c in log if v > 2 * b - 4}:
                base.setdefault(c, []).append(2 * b)
            before = sum(map(len, base.values())) + len(log)
            base = {c: v[-2:] for c, v in base.items()}
            log = [(v, c) for v, c in log if c not in base or v > base[c][0]]
            deleted = before - sum(map(len, base.values())) - len(log)
        expected.append((2 * b, b % 2 == 0, sum(map(len, base.values())), len(log), deleted))
    assert got == expected
    retained = upkeep.expire_versions(spark, scratch).where("status = 'retained'").groupBy("kind").count().collect()
    assert {r.kind: r["count"] for r in retained} == {"base": got[-1][2], "changes": got[-1][3]}


def test_cleaned_views_stay_the_same(spark, scratch):
    t = KeyedTable(spark, f"{scratch}/users", changes_by_place=True)
    t.write_base(_df(spark, [_row(0, i, f"k{i}", city, "n") for i, city in enumerate("XY")]), 0)
    for batch in (1, 2, 3, 4):
        _commit(t, spark, batch, [_row(batch, 10 + batch, "new", c, f"n{batch}") for c in ("XY" if batch == 1 else "X")])
        if batch < 4:
            t.compact()
    views = _triples(t.read_optimized()), _triples(t.read_snapshot())
    assert t.clean() == {"base": 2, "changes": 2}  # the first batch's changes of Y stay
    assert (_triples(t.read_optimized()), _triples(t.read_snapshot())) == views
    t.publish_views()
    assert _triples(spark.table("users")) == views[1]


def test_compaction_shares_a_large_piece(spark, scratch, monkeypatch):
    monkeypatch.setattr("keyflow.table.ROWS_PER_TASK", 5)
    t = KeyedTable(spark, f"{scratch}/users")
    big, small = "Big", "Small"
    t.write_base(_df(spark, [_row(0, i, f"k{i}", small if i == 30 else big, "old") for i in range(31)]), 0)
    for batch in (1, 2, 3):
        _commit(t, spark, batch, [_row(batch, 100 * batch + i, f"k{i}", big, f"n{batch}") for i in range(batch)])
        t.compact()
    names = ["n3"] * 3 + ["old"] * 27
    assert _triples(t.read_optimized()) == sorted([(f"k{i}", big, n) for i, n in enumerate(names)] + [("k30", small, "old")])
    per_file = t.written_files().where("through = 3").collect()
    assert len(per_file) >= 6 and max(f["rows"] for f in per_file) <= 5


@pytest.mark.parametrize("every", [1, 2, 3])
def test_compaction_cost(spark, scratch, every):
    changes = [_row(b, 10 * b + i, f"k{i}", city, f"n{b}") for b in (1, 2, 4, 5) for i, city in enumerate("XYX"[: b % 3 + 1])]
    _input_tables(spark, scratch, [_row(0, i, f"k{i}", "X", "n") for i in range(5)], changes)
    rows = upkeep.compaction_cost_per_batch(spark, scratch, every).orderBy("batch_id").collect()
    state, since = {(f"k{i}", "X") for i in range(5)}, set()
    for position, (r, b) in enumerate(zip(rows, (1, 2, 4, 5), strict=True), start=1):
        since |= {(c[0], c[7]) for c in changes if c[12] == b}
        state |= since
        cities = {city for _, city in since}
        assert (r.batch_id, r.compacted) == (b, position % every == 0)
        if r.compacted:
            assert (r.partitions, r.changed_rows, r.files) == (len(cities), len(since), len(cities)) and r.bytes > 0
            assert r.rewritten_rows == sum(city in cities for _, city in state)
            since = set()
        else:
            assert r[2:] == (0, 0, 0, 0, 0)


@pytest.mark.parametrize("scope", ["partition", "global"])
def test_finding_a_value_opens_only_files_that_can_hold_it(spark, scratch, scope):
    t = KeyedTable(spark, f"{scratch}/users", scope=scope, stats_columns=["firstname"])
    t.write_base(_df(spark, [_row(5, i, f"k{i}", "VWXYZ"[i // 2], f"name{i}") for i in range(10)]), 0)
    t.write_stats()
    assert _files_opened(t.find("firstname", "name4")) == 1
    assert _triples(t.find("firstname", "name4")) == [("k4", "X", "name4")]
    # An update away from the name, a late change older than the stored row, and a new match.
    _commit(t, spark, 6, [_row(6, 20, "k4", "X", "other"), _row(1, 21, "k7", "Y", "name4"), _row(6, 22, "k9", "Z", "name4")])
    if scope == "partition":
        assert _files_opened(t.find("firstname", "name4")) == 3
    for _ in range(2):
        assert _triples(t.find("firstname", "name4")) == [("k9", "Z", "name4")]
        assert t.find("firstname", "absent").count() == 0
        t.compact()


def test_cleaned_versions_that_partitions_share(spark, tmp_path):
    # Made-up history: every batch changes some of 40 cities, one city changes each time.
    base = [_row(0, i, f"u{i}", f"City{i % 40}", "old") for i in range(80)]
    changes = [_row(b, 100 * b + i, f"u{i}", f"City{i % 40}", f"new{b}") for b in range(1, 9) for i in {0, b, b + 1, 2 * b + 9}]
    table = KeyedTable(spark, str(tmp_path / "t"), shared_files=True)
    table.import_history(_df(spark, base), _df(spark, changes))
    cities = lambda rows: {r["city"] for r in rows}
    versions = {0: cities(_df(spark, base).collect())}
    for upto in (2, 4, 6):
        table.compact(upto=upto)
        versions[upto] = {f"City{i % 40}" for r in changes if upto - 2 < r[-2] <= upto for i in [int(r[0][1:])]}
        before = _triples(table.read_snapshot()), _triples(table.read_optimized())
        deleted = table.clean(keep=2)
        assert (_triples(table.read_snapshot()), _triples(table.read_optimized())) == before
        newest = {c: sorted(v for v in versions if c in versions[v])[-2:] for c in {f"City{i}" for i in range(40)}}
        lost = {v: {c for c in versions[v] if v not in newest[c]} for v in versions}
        assert deleted["base"] == sum(map(len, lost.values()))
        versions = {v: versions[v] - lost[v] for v in versions}
        stored = spark.read.schema(table._base_schema()).parquet(table.base_dir)
        assert {(r["through"], r["city"]) for r in stored.collect()} == {(v, c) for v in versions for c in versions[v]}
        kept = {(r[-2], f"City{int(r[0][1:]) % 40}") for r in changes}
        kept = {(b, c) for b, c in kept if b > newest[c][0]}
        assert {(r["batch_id"], r["city"]) for r in table.read_changes().collect()} == kept
        assert table.obsolete_folders(keep=2).isEmpty()
        assert len(list((tmp_path / "t" / "base").rglob("*.parquet"))) < 40
