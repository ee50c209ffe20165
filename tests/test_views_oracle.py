"""Table-view and report jobs compared with their DuckDB reference SQL."""

import pytest

from compare import assert_same_rows
from keyflow.plans import stored, upkeep, views

CASES = [
    (views.read_snapshot_view, views.SNAPSHOT_SQL),
    (upkeep.upsert_partition_scope, views.UPSERT_PARTITION_SCOPE_SQL),
    (upkeep.upsert_global_scope, views.UPSERT_GLOBAL_SCOPE_SQL),
    (stored.read_optimized_view, views.READ_OPTIMIZED_SQL),
    (stored.read_optimized_global_scope, views.READ_OPTIMIZED_GLOBAL_SQL),
    (views.latest_per_key, views.LATEST_PER_KEY_SQL),
    (views.count_views, views.COUNT_VIEWS_SQL),
    (views.batch_ingest_report, views.BATCH_INGEST_REPORT_SQL),
    (views.compaction_schedule, views.COMPACTION_SCHEDULE_SQL),
    (views.partition_row_counts, views.PARTITION_ROW_COUNTS_SQL),
    (views.partition_column_stats, views.PARTITION_COLUMN_STATS_SQL),
    (views.keys_in_several_partitions, views.KEYS_IN_SEVERAL_PARTITIONS_SQL),
    (views.partition_moves, views.PARTITION_MOVES_SQL),
    (views.pending_changes, views.PENDING_CHANGES_SQL),
    (views.latest_users_in_city, views.LATEST_USERS_IN_CITY_SQL),
    (views.table_state_per_batch, views.TABLE_STATE_PER_BATCH_SQL),
    (upkeep.read_by_name, upkeep.READ_BY_NAME_SQL),
    (views.versions_per_key_histogram, views.VERSIONS_PER_KEY_HISTOGRAM_SQL),
    (views.table_history, views.TABLE_HISTORY_SQL),
    (upkeep.expire_versions, upkeep.EXPIRE_VERSIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(fn(spark, folder), folder, sql)


STORED = [
    (stored.filter_snapshot_by_partition, stored.FILTER_SNAPSHOT_BY_PARTITION_SQL),
    (stored.filter_by_partition_prefix, stored.FILTER_BY_PARTITION_PREFIX_SQL),
    (upkeep.compact_table, views.UPSERT_PARTITION_SCOPE_SQL),
    (upkeep.write_partitioned_table, views.UPSERT_PARTITION_SCOPE_SQL),
    (upkeep.rewrite_small_files, views.UPSERT_PARTITION_SCOPE_SQL),
]


@pytest.mark.parametrize("fn,sql", STORED, ids=[c[0].__name__ for c in STORED])
def test_stored_table_jobs_match_reference_sql(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), odd, sql)


def test_stored_table_views_equal_declared_views(spark, odd):
    t = stored.stored_table(spark, odd)
    assert_same_rows(t.with_path(t.read_optimized()), odd, views.READ_OPTIMIZED_SQL)
    assert_same_rows(t.with_path(t.read_snapshot()), odd, views.SNAPSHOT_SQL)
    g = stored.stored_table(spark, odd, scope="global")
    assert_same_rows(g.read_optimized(), odd, views.READ_OPTIMIZED_GLOBAL_SQL)
    assert_same_rows(g.read_snapshot(), odd, views.UPSERT_GLOBAL_SCOPE_SQL)


def test_filters_return_rows_of_the_target_partition(spark, odd):
    t = stored.stored_table(spark, odd)
    ro = {(r["id"], r["country"], r["state"], r["city"]): r for r in t.read_optimized().collect()}
    target = views.largest_partition(t.with_path(t.read_optimized()))
    rows = stored.filter_by_partition(spark, odd).collect()
    assert 0 < len(rows) <= 10 and len({r["id"] for r in rows}) == len(rows)
    for r in rows:
        full = ro[(r["id"], target["country"], target["state"], target["city"])]
        assert (full["firstname"], full["city"]) == (r["firstname"], r["city"])
    contacts = stored.filter_city_contacts(spark, odd).collect()
    assert 0 < len(contacts) <= 5
    assert all(c["city"] == target["city"] and c["state"] == target["state"] for c in contacts)
    path = stored.filter_by_partition_path(spark, odd).collect()
    assert path and all(r["literal"] == "bare" for r in path) and len(path) <= 5
    preview = stored.preview_rows(spark, odd).collect()
    assert len(preview) == 10
    for r in preview:
        assert ro[(r["id"], r["country"], r["state"], r["city"])]["seq"] == r["seq"]


def test_publish_views(spark, odd):
    got = {r["name"]: r["rows"] for r in stored.publish_views(spark, odd).collect()}
    counts = {r["view"]: r["rows"] for r in views.count_views(spark, odd).collect()}
    assert got == {"users": counts["users_rt"], "users_rt": counts["users_rt"], "users_ro": counts["users_ro"]}
    names = {r["tableName"] for r in spark.sql("SHOW TABLES").collect()}
    assert {"users", "users_rt", "users_ro"} <= names


def test_table_file_stats_cover_the_view(spark, odd):
    stats = stored.table_file_stats(spark, odd).collect()
    t = stored.stored_table(spark, odd)
    assert sum(r["rows"] for r in stats) == t.read_optimized().count()
    assert all(r["file"].endswith(".parquet") for r in stats)


def test_approx_partitions_touched(spark, odd):
    from collections import defaultdict

    import model

    parts = defaultdict(set)
    rows = defaultdict(int)
    for r in model.load(odd, "user_changes"):
        parts[r["batch_id"]].add((r["country"], r["state"], r["city"]))
        rows[r["batch_id"]] += 1
    got = {r["batch_id"]: r["approx_partitions"] for r in views.approx_partitions_touched(spark, odd).collect()}
    assert set(got) == set(parts)
    for b, p in parts.items():
        n = len(p)
        assert got[b] <= rows[b]
        assert got[b] == n if n <= 20 else abs(got[b] - n) <= 0.05 * n


def test_encode_user_json_round_trip(spark, odd):
    import json

    import model

    base = {(r["id"], r["country"], r["state"], r["city"]): r for r in model.load(odd, "user_base")}
    got = views.encode_user_json(spark, odd).collect()
    assert len(got) == len(base)
    for r in got:
        src = base[(r["id"], r["country"], r["state"], r["city"])]
        assert json.loads(r["json"]) == {f: src[f] for f in model.FIELDS}
