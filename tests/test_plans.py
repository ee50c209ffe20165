"""Physical plans: pruning reaches the scans, hot keys combine before the shuffle, no Python UDFs."""

import pytest
from pyspark.sql import functions as F

from keyflow.operators import versions as V
from keyflow.plans import messages, stored, views
from keyflow.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_limits_before_the_shuffle(spark, small):
    plan = _plan(V.latest_per_key(tables.distinct_changes(spark, small), V.identity_columns()))
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial != -1
    # The partial limit sits below (after, in the printed tree) the exchange on the identity.
    assert plan.rfind("Partial") > plan.find("Exchange hashpartitioning(id")


def test_partition_filters_reach_base_and_change_scans(spark, odd):
    t = stored.stored_table(spark, odd)
    target = views.largest_partition(t.with_path(t.read_optimized()))
    snap = t.read_snapshot().where((F.col("country") == target["country"]) & (F.col("state") == target["state"]))
    plan = _plan(snap)
    assert "PartitionFilters: [isnotnull(country" in plan
    assert "PushedFilters: [IsNotNull(country), IsNotNull(state), EqualTo(country" in plan
    text = stored.explain_partition_prefix(spark, odd)
    assert "PartitionFilters" in text


def test_read_optimized_filter_prunes_to_one_partition(spark, odd):
    t = stored.stored_table(spark, odd)
    target = views.largest_partition(t.with_path(t.read_optimized()))
    df = t.read_optimized().where(
        (F.col("country") == target["country"]) & (F.col("state") == target["state"]) & (F.col("city") == target["city"])
    )
    df.collect()
    files = {r[0] for r in df.select(F.col("_metadata.file_path")).collect()}
    assert all(f"city={target['city']}/" in f for f in files)


def test_projection_pruned_at_scan(spark, small):
    plan = _plan(views.read_snapshot_view(spark, small).select("id", "country"))
    assert "ReadSchema: struct<id:string,city:string,state:string,country:string,ingestion_time" in plan


def test_top_k_has_no_full_sort(spark, small):
    plan = _plan(messages.hottest_keys(spark, small))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job",
    [messages.parse_user_messages, messages.split_rejects, messages.field_null_profile, views.read_snapshot_view,
     views.partition_moves, views.table_state_per_batch],
)
def test_no_python_udfs(spark, small, job):
    plan = _plan(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
