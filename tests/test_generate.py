"""Synthetic users: properties, not values."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from keyflow.operators import generate as G
from keyflow.plans import upkeep
from keyflow.sources import tables

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def _age(dob, as_of):
    b = dt.date.fromisoformat(dob)
    return as_of.year - b.year - ((as_of.month, as_of.day) < (b.month, b.day))


def test_generate_users_properties(spark, small):
    geo = tables.geography(spark, small)
    places = {(r["country"], r["state"], r["city"]) for r in geo.collect()}
    rows = G.generate_users(spark, 3000, geo, seed=7, as_of="2026-03-01").collect()
    assert len(rows) == 3000
    assert len({r["id"] for r in rows}) == 3000
    as_of = dt.date(2026, 3, 1)
    for r in rows:
        assert UUID.match(r["id"])
        assert 20 <= _age(r["dob"], as_of) <= 30
        assert "\n" not in r["address"]
        assert (r["country"], r["state"], r["city"]) in places
        assert r["firstname"] and r["lastname"] and r["email"] and r["phone"] and r["zipcode"]
    with pytest.raises(ValueError):
        G.generate_users(spark, 0, geo, seed=7, as_of="2026-03-01")


def test_generation_is_independent_of_parallelism(spark, small):
    geo = tables.geography(spark, small)
    a = sorted(map(tuple, G.generate_users(spark, 500, geo, seed=3, as_of="2026-03-01").collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, G.generate_users(spark, 500, geo, seed=3, as_of="2026-03-01").repartition(5).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_assign_geography_distribution(spark, small):
    geo = tables.geography(spark, small)
    rows = spark.range(100_000).withColumnRenamed("id", "row_number")
    got = G.assign_geography(rows, geo, seed=11).groupBy("country", "city", "state").count().collect()
    cities = defaultdict(int)
    for g in geo.collect():
        cities[g["country"]] += 1
    per_country = Counter()
    for r in got:
        per_country[r["country"]] += r["count"]
    for c, n in per_country.items():
        assert abs(n / 100_000 - 1 / len(cities)) <= 0.01
    for r in got:
        share = r["count"] / per_country[r["country"]]
        assert abs(share - 1 / cities[r["country"]]) <= 0.2 / cities[r["country"]]


def test_synthetic_birth_dates(spark, small):
    rows = upkeep.synthetic_birth_dates(spark, small, as_of="2026-03-01").collect()
    assert len(rows) == tables.user_base(spark, small).count()
    for r in rows:
        assert 20 <= _age(r["dob"], dt.date(2026, 3, 1)) <= 30


def test_generate_users_job_writes_jsonl(spark, small):
    rows = upkeep.generate_users(spark, small, n=25000).collect()
    assert len(rows) == 25000
