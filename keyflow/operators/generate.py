"""Synthetic users for load tests, generated by Spark from ``spark.range``.

Every value is a pure function of (seed, row number): hashes of the seed and row number pick
words, digits and places, so the same seed gives the same rows at any parallelism and no row
passes through the driver. Places come from the known-places table: a country is drawn
uniformly, then a city uniformly within it (so cities of small countries are more likely).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.text import single_line
from keyflow.schema import RECORD_FIELDS

# Name parts for synthetic names: given names and family names are built from two syllables.
SYLLABLES = ["al", "bel", "cor", "dra", "esh", "fen", "ga", "hal", "io", "ka", "las", "mar", "ne", "od", "par",
             "qui", "ren", "so", "tav", "ul", "vi", "wen", "ya", "zel"]
STREETS = ["Harbor", "Lantern", "Millrace", "Orchard", "Quarry", "Saltmarsh", "Tannery", "Foundry"]
STREET_KINDS = ["Rd", "St", "Ave", "Lane", "Row", "Close", "Marg", "Nagar"]
MAIL_DOMAINS = ["example.com", "example.net", "example.org", "mail.test", "post.example", "inbox.invalid"]


def _u(seed: int, row: Column, salt: str) -> Column:
    """A uniform non-negative 63-bit integer from (seed, row, salt)."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(salt), row)) % F.lit(2**62)


def _pick(words: list[str], seed: int, row: Column, salt: str) -> Column:
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (_u(seed, row, salt) % len(words) + 1).cast("int"))


def synthetic_ids(row: Column, seed: int) -> Column:
    """UUID-shaped key: 8-4-4-4-12 lowercase hex, version nibble 4, variant 8, 9, a or b.

    Built from the md5 of (seed, row), so ids are unique per row and repeatable.
    """
    h = F.md5(F.concat_ws(":", F.lit("keyflow-id"), F.lit(str(seed)), row.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def synthetic_birth_dates(row: Column, seed: int, as_of: str, min_age: int = 20, max_age: int = 30) -> Column:
    """A ``yyyy-MM-dd`` birth date for an age of ``min_age`` to ``max_age`` whole years on ``as_of``.

    The date is drawn uniformly from (as_of - (max_age + 1) years, as_of - min_age years]: the
    oldest day is the day after the (max_age + 1)-th birthday would fall.
    """
    ref = F.to_date(F.lit(as_of))
    latest = F.add_months(ref, -12 * min_age)
    earliest = F.date_add(F.add_months(ref, -12 * (max_age + 1)), 1)
    span = F.datediff(latest, earliest) + 1
    d = F.date_add(earliest, (_u(seed, row, "dob") % span).cast("int"))
    return F.date_format(d, "yyyy-MM-dd")


def assign_geography(rows: DataFrame, geography: DataFrame, seed: int, row_col: str = "row_number") -> DataFrame:
    """Give each row a place: a uniform country, then a uniform city of that country.

    Countries and their cities are numbered by small windows over the known-places table (one
    row per city), then joined on (country index, city index). The places table has one row per
    city, a size fixed by geography rather than by the data, and is broadcast.
    """
    geo = geography.select("country", "state", "city", "zip_prefix")
    countries = geo.select("country").distinct().withColumn(
        "country_idx", (F.row_number().over(Window.orderBy("country")) - 1).cast("long")
    )
    n_countries = countries.count()
    cities = geo.join(countries, "country").withColumn(
        "city_idx", (F.row_number().over(Window.partitionBy("country").orderBy("state", "city", "zip_prefix")) - 1).cast("long")
    )
    sizes = cities.groupBy("country_idx").agg(F.count(F.lit(1)).alias("n_cities"))
    r = F.col(row_col)
    picked = rows.withColumn("country_idx", _u(seed, r, "country") % n_countries)
    picked = picked.join(F.broadcast(sizes), "country_idx").withColumn(
        "city_idx", _u(seed, r, "city") % F.col("n_cities")
    )
    return picked.join(F.broadcast(cities), ["country_idx", "city_idx"]).drop("country_idx", "city_idx", "n_cities")


def generate_users(spark: SparkSession, n: int, geography: DataFrame, seed: int, as_of: str) -> DataFrame:
    """``n`` synthetic user records (the eleven string fields). ``n`` must be positive."""
    if n <= 0:
        raise ValueError("n must be positive")
    rows = spark.range(n).withColumnRenamed("id", "row_number")
    r = F.col("row_number")
    placed = assign_geography(rows, geography, seed)
    first = F.initcap(F.concat(_pick(SYLLABLES, seed, r, "f1"), _pick(SYLLABLES, seed, r, "f2")))
    last = F.initcap(F.concat(_pick(SYLLABLES, seed, r, "l1"), _pick(SYLLABLES, seed, r, "l2"), _pick(SYLLABLES, seed, r, "l3")))
    out = placed.select(
        "row_number",
        synthetic_ids(r, seed).alias("id"),
        first.alias("firstname"),
        last.alias("lastname"),
        "country",
        "state",
        "city",
        "zip_prefix",
    )
    out = out.select(
        "*",
        F.concat(F.lower(F.col("firstname")), F.lit("."), F.lower(F.col("lastname")), (_u(seed, r, "mail") % 1000).cast("string"),
                 F.lit("@"), _pick(MAIL_DOMAINS, seed, r, "dom")).alias("email"),
        F.format_string("555-%03d-%04d", (_u(seed, r, "p1") % 1000).cast("int"), (_u(seed, r, "p2") % 10000).cast("int")).alias("phone"),
        synthetic_birth_dates(r, seed, as_of).alias("dob"),
        single_line(
            F.format_string("%d %s %s\nBlock %d", (_u(seed, r, "a1") % 999 + 1).cast("int"), _pick(STREETS, seed, r, "a2"),
                            _pick(STREET_KINDS, seed, r, "a3"), (_u(seed, r, "a4") % 40 + 1).cast("int"))
        ).alias("address"),
        F.concat(F.col("zip_prefix"), F.format_string("%02d", (_u(seed, r, "zip") % 100).cast("int"))).alias("zipcode"),
    )
    return out.select(*RECORD_FIELDS)
