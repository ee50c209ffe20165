"""Find personal data: by its form, and by the words that introduce it.

Addresses, card numbers and the like that are certain by their form are the seeds. The words in front
of them are lexical patterns ("call me on"), which also introduce identifiers that no fixed form
covers. Patterns and identifiers vouch for each other over a few rounds: a pattern is trusted for the
share of known identifiers among all it introduces, and an identifier for the patterns around it.

Everything is a DataFrame expression. Each form is matched in one pass: the pieces between matches
give their places and the words in front.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from keyflow.sources.tables import read_table
from keyflow.storage import new_run_dir

# Possessive repeats, and starts only at the edge of a run or where the last match ended, let the
# expressions read each character a fixed number of times.
_ADDRESS_START = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
FORMS = {
    "email": _ADDRESS_START + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
"""Forms that are certain, in the order in which kinds are listed."""
LOOSE_FORMS = {
    "number": r"(?:(?<![0-9])|\G)[0-9](?:[ ()./-]{0,2}+[0-9]){6,18}+(?![0-9])",
    "spelled": _ADDRESS_START + r" ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[A-Za-z0-9-]++)++",
}
"""Forms that may be personal data, if the words in front say so."""
_HINTS = {"email": "@", "phone": "+", "spelled": "t"}
_KINDS = list(FORMS)
_AHEAD = 64

ROUNDS = 3
TRUSTED = 0.8
SUPPORT = 5


def _matches(text: Column, kind: str, form: str) -> Column:
    """All matches of a form with the number of characters since the last one and the end of those."""
    found = F.zip_with(
        F.regexp_extract_all(text, F.lit(form), F.lit(0)),
        F.split(text, form, -1),
        lambda value, gap: F.struct(F.lit(kind).alias("kind"), value.alias("value"), F.length(gap).alias("gap"), F.right(gap, F.lit(_AHEAD)).alias("ahead")),
    )
    likely = F.contains(text, F.lit(_HINTS[kind])) if kind in _HINTS else text.rlike("[0-9]")
    return F.when(likely, F.filter(found, lambda x: x["value"].isNotNull()))


def _valid() -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    small = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(F.col("kind") == "ip", F.col("value").rlike(rf"^{small}(?:\.{small}){{3}}$"))
        .when(F.col("kind") == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
        .when(F.col("kind") == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def find_mentions(documents: DataFrame) -> DataFrame:
    """One row per match of a form, and one without a kind for every document.

    Returns row (a number per document), doc_id, kind, value, ahead (text in front), first and last
    (code points, last exclusive). A loose match is left out where it overlaps a certain one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    arrays = [_matches(F.col("text"), kind, form) for kind, form in (FORMS | LOOSE_FORMS).items()]
    no_kind = F.lit(None).cast("string")
    itself = F.array(F.struct(no_kind.alias("kind"), F.lit("").alias("value"), F.lit(0).alias("gap"), F.lit("").alias("ahead")))
    none = F.slice(itself, 1, 0)
    spans = texts.select("row", "doc_id", F.posexplode(F.flatten(F.array(itself, *[F.coalesce(a, none) for a in arrays]))).alias("order", "x"))
    spans = spans.select("row", "doc_id", "order", "x.*").repartition("row")
    so_far = Window.partitionBy("row", "kind").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    last = F.sum(F.col("gap") + F.length("value")).over(so_far)
    spans = spans.withColumn("last", last).withColumn("first", F.col("last") - F.length("value")).filter(F.col("kind").isNull() | _valid())

    certain = F.col("kind").isin(_KINDS)
    forward = Window.partitionBy("row").orderBy("first", "last", "kind").rowsBetween(Window.unboundedPreceding, -1)
    backward = Window.partitionBy("row").orderBy(F.desc("first"), F.desc("last"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.max(F.when(certain, F.col("last"))).over(forward)
    after = F.min(F.when(certain, F.col("first"))).over(backward)
    spans = spans.withColumn("before", before).withColumn("after", after)
    free = (F.coalesce("before", F.lit(0)) <= F.col("first")) & (F.coalesce("after", "last") >= F.col("last"))
    return spans.filter(F.col("kind").isNull() | certain | free).select("row", "doc_id", "kind", "value", "ahead", "first", "last")


def _identity() -> Column:
    """What makes two mentions the same identifier, however they are written."""
    address = F.regexp_replace(F.regexp_replace(F.lower("value"), r" ?[(\[]at[)\]] ?", "@"), r" ?[(\[]dot[)\]] ?", ".")
    return F.when(F.col("kind").isin("email", "spelled"), address).when(F.col("kind") == "ip", F.col("value")).otherwise(F.regexp_replace("value", "[^0-9]", ""))


def _fits(kind: Column) -> Column:
    """Whether an identifier of loose form can be of the given kind."""
    size = F.length("identity")
    return (
        F.when(kind == "email", F.col("form") == "spelled")
        .when(kind == "card", (F.col("form") == "number") & size.between(13, 19))
        .when(kind == "phone", (F.col("form") == "number") & size.between(7, 15))
        .otherwise(False)
    )


def discover_identifiers(mentions: DataFrame, rounds: int = ROUNDS, trusted: float = TRUSTED, support: int = SUPPORT) -> DataFrame:
    """Identifiers of loose form that trusted patterns introduce: identity and kind.

    A pattern is the last word, or the last two, in front of an identifier. In each round its trust
    for a kind is the share of known identifiers of that kind among all different ones it introduces,
    for at least `support` known ones; an identifier becomes known when the chance that all its
    patterns are wrong falls to 1 - trusted. Repeated texts don't add trust.
    """
    words = F.regexp_replace(F.lower(F.trim("ahead")), r"\s+", " ")
    patterns = F.array(F.regexp_extract(words, r"([^ ]+)$", 1), F.regexp_extract(words, r"([^ ]+ [^ ]+)$", 1))
    edges = (
        mentions.filter("kind is not null")
        .select(F.explode(patterns).alias("pattern"), _identity().alias("identity"), F.when(F.col("kind").isin(_KINDS), F.col("kind")).alias("seed"), F.col("kind").alias("form"))
        .filter("pattern <> ''")
        .groupBy("pattern", "identity")
        .agg(F.max("seed").alias("seed"), F.max("form").alias("form"))
    )
    folder = new_run_dir(mentions.sparkSession, "patterns")
    edges.write.parquet(f"{folder}/edges")
    edges = mentions.sparkSession.read.parquet(f"{folder}/edges")
    totals = edges.groupBy("pattern").agg(F.count("*").alias("total"))
    known = None
    for number in range(rounds):
        kinds = edges.select("pattern", F.col("seed").alias("kind")).filter("kind is not null")
        if known is not None:
            kinds = kinds.union(edges.filter("seed is null").join(known, "identity").select("pattern", "kind"))
        trust = kinds.groupBy("pattern", "kind").agg(F.count("*").alias("hits")).filter(F.col("hits") >= support)
        trust = trust.join(totals, "pattern").select("pattern", "kind", (F.col("hits") / (F.col("total") + 1)).alias("trust"))
        vouched = edges.filter("seed is null").join(trust, "pattern").filter(_fits(F.col("kind")))
        doubt = vouched.groupBy("identity", "kind").agg(F.exp(F.sum(F.log(1 - F.col("trust")))).alias("doubt"))
        best = doubt.groupBy("identity").agg(F.min(F.struct("doubt", "kind")).alias("x"))
        best.filter(F.col("x.doubt") <= 1 - trusted).select("identity", "x.kind").write.parquet(f"{folder}/known-{number}")
        known = mentions.sparkSession.read.parquet(f"{folder}/known-{number}")
    return known


def find_personal_data(documents: DataFrame, rounds: int = ROUNDS, trusted: float = TRUSTED, support: int = SUPPORT) -> DataFrame:
    """All personal data of every document, as spans in text order within each kind.

    documents needs doc_id and text; other columns are ignored. Returns doc_id and spans, an array of
    (kind_number, first, last, kind, value, discovered), where places count code points from 0 and
    `discovered` marks identifiers found by the words in front of them. A null or empty text has no
    spans; repeated rows stay separate rows.
    """
    path = f"{new_run_dir(documents.sparkSession, 'mentions')}/mentions"
    find_mentions(documents).write.parquet(path)
    mentions = documents.sparkSession.read.parquet(path)
    found = discover_identifiers(mentions, rounds, trusted, support).select("identity", F.col("kind").alias("new_kind"))
    loose = mentions.filter(F.col("kind").isin(list(LOOSE_FORMS))).withColumn("identity", _identity()).join(found, "identity")
    loose = loose.select("row", "doc_id", F.col("new_kind").alias("kind"), "value", "first", "last", F.lit(True).alias("discovered"))
    certain = mentions.filter(F.col("kind").isNull() | F.col("kind").isin(_KINDS))
    certain = certain.select("row", "doc_id", "kind", "value", "first", "last", F.lit(False).alias("discovered"))
    number = F.array_position(F.array(*map(F.lit, _KINDS)), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct(number.alias("kind_number"), "first", "last", "kind", "value", "discovered"))
    grouped = certain.union(loose).groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(span)).alias("spans"))
    return grouped.select("doc_id", "spans")


def _places(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of what is certain by its form."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    certain = F.filter("spans", lambda s: ~s["discovered"])
    found = found.select("doc_id", certain.alias("certain"), "spans")
    counts = [_count(F.col("certain"), kind).alias(f"n_{kind}") for kind in _KINDS]
    return found.select("doc_id", *counts, F.sha2(_places(F.col("certain")).cast("binary"), 256).alias("base_sha256"), _places(F.col("spans")).alias("spans"))
