"""Extract the article text of web pages with a template deduced from each site.

Pages are sequences of tokens: elements, known by their path, and runs of text within them. Tokens
that occur equally often on every page of a site form an equivalence class. Classes that hold
elements and occur on most pages make up the site's template, nested as their elements are; what
lies between them are slots, which each page fills with its own text. Classes are found with grouped
sums per site, whatever its number of pages.

Text of the template is no part of an article. Tags and names only help: an element marked as
article bounds the text, and menus, adverts, comments and the like go even if they differ by page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.llm import textscan
from keyflow.llm.tables import FILTER_BITS
from keyflow.sources.tables import read_table

# Tags, quotes and comments without an end reach to the end of the page, so each character is read once.
_ATTRIBUTES = r"(?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|textarea|title|iframe|svg)\b{_ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)"
    r"|([^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACES = frozenset(["br", "td", "th", "option"])
NOT_TEXT = frozenset("nav header footer aside form head button select menu dialog".split())
NOT_TEXT_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header masthead menu "
    "modal nav navbar navigation newsletter notice notices pagination popup promo related share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
TEXT_NAMES = frozenset("article content entry post story".split())
LEAST_PAGES = 3
"""Text must recur on so many pages of a site to count as its template's."""
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_DIVISIONS = BLOCKS - _HEADINGS - frozenset("address blockquote dd dt figcaption li p pre summary".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CELLS = frozenset("table td th caption".split())
_ROWS = frozenset("thead tbody tfoot".split())
_HOLDERS = BLOCKS - frozenset("address div p li dd dt".split()) | _CELLS | {"button"}
# Elements whose end tag may be left out: what a start tag ends, and where the search for it stops.
_ENDS = {
    "li": (frozenset(["li"]), _HOLDERS),
    "dt": (frozenset(["dt", "dd"]), _HOLDERS),
    "dd": (frozenset(["dt", "dd"]), _HOLDERS),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    **dict.fromkeys(_ROWS, (_ROWS, frozenset(["table"]))),
    "option": (frozenset(["option"]), frozenset(["select"])),
}
_PARAGRAPH = frozenset(["p"]), _CELLS | {"button"}


def _innermost(open_: list[str], counts: Counter, tags: frozenset[str], bounds: frozenset[str]) -> int:
    """Place of the innermost open element with one of the tags, or the number of open elements."""
    if any(counts[t] for t in tags):
        for at in range(len(open_) - 1, -1, -1):
            if open_[at] in tags:
                return at
            if open_[at] in bounds:
                break
    return len(open_)


def _walk(html: str) -> Iterator[tuple[str, str, str]]:
    """(what, tag or text, attributes); what is text, open or close. Every opened element is closed where HTML ends it."""
    open_, counts = [], Counter()
    for _, slash, tag, attributes, text in _TOKEN.findall(html):
        if text:
            yield "text", text, ""
            continue
        tag = tag.lower()
        if not tag or slash and tag in _EMPTY:
            continue
        if slash:
            own = frozenset([tag])
            bounds = frozenset(["table"]) if tag in _CELLS or tag in _ROWS or tag == "tr" else _CELLS if tag in BLOCKS else _HOLDERS
            ends = [_innermost(open_, counts, own, bounds - own)]
        else:
            ends = [_innermost(open_, counts, *_ENDS[tag])] if tag in _ENDS else []
            if tag in BLOCKS:
                ends.append(_innermost(open_, counts, *_PARAGRAPH))
        for _ in range(len(open_) - min(ends, default=len(open_))):
            counts[open_[-1]] -= 1
            yield "close", open_.pop(), ""
        if not slash:
            yield "open", tag, attributes
            if tag in _EMPTY:
                yield "close", tag, ""
            else:
                open_.append(tag)
                counts[tag] += 1
    while open_:
        yield "close", open_.pop(), ""


@lru_cache(1 << 14)
def _element(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """An element's label (its tag and first name) and whether tag or names hint that it is no article text.

    Only whole names count: a layout "with-sidebar" is no sidebar. Within an article, an id is
    just the target of a link.
    """
    found = [(kind.lower(), value.strip("\"'").lower().split()) for kind, value in _NAMES.findall(attributes)] if "=" in attributes else []
    names = [n for _, words in sorted(found) for n in words]
    label = re.sub(r"\d+", "0", f"{tag} {names[0]}") if names and tag not in ("html", "body") else tag
    if tag in NOT_TEXT:
        return label, not (tag == "header" and in_article)
    if tag in ("html", "body", "article", "main") or tag in _HEADINGS or any(not TEXT_NAMES.isdisjoint(n.split("-")) for n in names):
        return label, False
    return label, any(n in NOT_TEXT_NAMES for kind, words in found if kind != "id" or not in_article for n in words)


@lru_cache(1 << 16)
def _code(parent: int, value: str) -> int:
    return int.from_bytes(blake2b(f"{parent} {value}".encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def page_tokens(html: str) -> dict[int, list]:
    """Every token of a page by its code: label (empty for text), how often, characters in it, those outside menus and the like."""
    found, open_, total, plain, hidden, articles = {}, [(0, "page", 0, 0, False)], 0, 0, 0, 0

    def add(code: int, label: str, size: int, outside: int) -> None:
        token = found.setdefault(code, [label, 0, 0, 0])
        token[1] += 1
        token[2] += size
        token[3] += outside

    for what, value, attributes in _walk(html):
        if what == "text":
            text = " ".join(value.split())
            if text:
                total += len(text)
                plain += 0 if hidden else len(text)
                add(_code(open_[-1][0], f"'{text}"), "", len(text), 0)
        elif what == "open":
            label, hint = _element(value, attributes, articles > 0)
            articles += value == "article"
            open_.append((_code(open_[-1][0], label), f"{label}!" if hint else label, total, plain, hint))
            hidden += hint
        else:
            code, label, total_before, plain_before, hint = open_.pop()
            articles -= value == "article"
            hidden -= hint
            add(code, label, total - total_before, plain - plain_before)
    add(0, "/page", total, plain)
    return found


def fill_slots(html: str, container: str | None = None, template: frozenset[int] = frozenset(), kept: frozenset[int] = frozenset()) -> list[tuple[str, str]]:
    """The article's slots in order: the label of the template's element around each, and its text.

    container is the label of the element that bounds the article, template has the codes of the
    template's tokens, and kept those of elements that hold text although their names hint otherwise.
    Without a container, or on a page that lacks it, all repeated text goes. Within a container,
    authors repeat headings, phrases and paragraphs, so only divisions with a name and nothing but
    repeated text go.
    """
    blocks, parts, inside, hidden, articles, seen = [], [], 0, 0, 0, False
    open_ = [(0, "page", False, False, None)]  # code, place, hint, container, blocks and parts before

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((open_[-1][1], text))
        parts.clear()

    own = [True]  # whether an element has text that isn't the template's
    for what, value, attributes in _walk(html):
        if what == "text":
            if hidden or container is not None and not inside:
                continue
            repeated = bool(template) and _code(open_[-1][0], f"'{' '.join(value.split())}") in template
            if value.strip() and not repeated:
                own[-1] = True
            if not repeated or container is not None:
                parts.append(unescape(value) if "&" in value else value)
            continue
        if value in BLOCKS:
            end_block()
        elif value in SPACES and what == "open":
            parts.append(" ")
        if what == "open":
            label, hint = _element(value, attributes, articles > 0)
            code = _code(open_[-1][0], label)
            hint = hint and code not in kept
            bounds = label == container
            before = (len(blocks), len(parts)) if inside and " " in label and value in _DIVISIONS else None
            open_.append((code, label if code in template else open_[-1][1], hint, bounds, before))
            own.append(False)
            articles += value == "article"
            hidden += hint
            inside += bounds
            seen |= bounds
        else:
            _, _, hint, bounds, before = open_.pop()
            varied = own.pop()
            own[-1] |= varied
            articles -= value == "article"
            hidden -= hint
            inside -= bounds
            if before and not varied and template:
                del blocks[before[0] :], parts[before[1] :]
    end_block()
    if container is not None and not seen:
        return fill_slots(html, None, template, kept)
    slots = []
    for place, text in blocks:
        if slots and slots[-1][0] == place:
            slots[-1][1].append(text)
        else:
            slots.append((place, [text]))
    return [(place, "\n\n".join(texts)) for place, texts in slots]


def main_text(html: str, container: str | None) -> str:
    """The text blocks within the container, or within the whole page if it has no such container."""
    return "\n\n".join(text for _, text in fill_slots(html, container))


_TOKENS = "site string, page bigint, token bigint, label string, n bigint, size bigint, plain bigint"
_SLOTS = pa.list_(pa.struct([("place", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))


def _tokens(batches):
    for batch in textscan.pieces(batches, "html"):
        rows = [
            (site, page, code, *token)
            for site, page, html in zip(*(batch.column(c).to_pylist() for c in ("site", "page", "html")), strict=True)
            for code, token in page_tokens(html or "").items()
        ]
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["site", "page", "token", "label", "n", "size", "plain"])


def _texts(batches):
    for batch in textscan.pieces(batches, "html"):
        texts, places, known = [], [], {}
        for site, html, container, template, kept in zip(
            *(batch.column(c).to_pylist() for c in ("site", "html", "container", "template", "kept")), strict=True
        ):
            if site not in known:
                known[site] = frozenset(template or ()), frozenset(kept or ())
            slots = fill_slots(html or "", container, *known[site])
            start, found = 1, []
            for place, text in slots:
                found.append({"place": place, "start": start, "length": len(text)})
                start += len(text) + 2
            texts.append("\n\n".join(text for _, text in slots))
            places.append(found)
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(places, _SLOTS)], names=["page_id", "url", "text", "slots"]
        )


def _mark_copies(pages: DataFrame) -> DataFrame:
    """Add may_recur: true for each page that its site holds more than once, and for few others.

    Copies are looked up in a bitmap of at most 2 MiB, so the html of other pages stays where it is.
    """
    place = F.xxhash64("site", "page").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    copied = pages.groupBy("site", "page").agg(F.count("*").alias("copies")).filter("copies > 1").select(place.alias("place"))
    bitmap = copied.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    return pages.join(F.broadcast(bitmap), F.bitmap_bucket_number(place) == F.col("bucket"), "left").select(
        "site", "page", "html", F.coalesce(is_set, F.lit(False)).alias("may_recur")
    )


def site_templates(pages: DataFrame) -> DataFrame:
    """Each site's template: the codes of its tokens, the article's container if one is marked, and elements kept despite their names.

    pages needs site, page (a number that equal pages share) and html. Tokens with the same sum of
    hashed counts occur equally often on every page. A class of them is valid if it occurs on most
    pages and has an element, so a text counts only if it comes and goes with part of the structure.
    """
    # Copies of a page would make its text look like the site's, so equal pages count once.
    pages = _mark_copies(pages)
    once = pages.filter("may_recur").select("site", "page", "html").dropDuplicates(["site", "page"])
    tokens = (
        pages.filter("not may_recur")
        .select("site", "page", "html")
        .unionByName(once)
        .mapInArrow(_tokens, _TOKENS)
        .groupBy("site", "token")
        .agg(
            F.bit_xor(F.xxhash64("page", "n")).alias("vector"),
            F.count("*").alias("pages"),
            F.sum("size").alias("size"),
            F.sum("plain").alias("plain"),
            F.max("label").alias("label"),
        )
    )
    # Conditions on sums, not on the key, let Spark read the pages once for both uses of the tokens.
    site = tokens.filter("label = '/page' and vector is not null").select("site", F.struct("pages", "size", "plain").alias("all"))
    is_text, tag = F.col("label") == "", F.split("label", "[ !]")[0]
    telling = F.arrays_overlap(F.split("label", "[^a-z]+"), F.array(*map(F.lit, sorted(TEXT_NAMES))))
    rank = F.when(F.col("label").endswith("!"), 0).when(tag == "article", 3).when(tag == "main", 2).when(telling & tag.isin("div", "section", "td"), 1).otherwise(0)
    marked = (rank > 0) & (2 * F.col("plain") >= F.col("all.plain"))
    held = F.col("label").endswith("!") & ~tag.isin("nav", "footer", "aside", "head") & (4 * F.col("size") >= 3 * F.col("all.size"))
    classes = (
        tokens.join(site, "site")
        .filter((2 * F.col("pages") >= F.col("all.pages")) & (~is_text | (F.col("pages") >= LEAST_PAGES)))
        .groupBy("site", "vector", "pages")
        .agg(
            F.collect_list("token").alias("tokens"),
            F.bool_or(~is_text).alias("valid"),
            F.sum(F.when(is_text, F.col("size")).otherwise(0)).alias("repeated"),
            F.max("all.size").alias("size"),
            F.max(F.when(marked, F.struct(rank.alias("rank"), "plain", "label"))).alias("container"),
            F.collect_list(F.when(held, F.col("token"))).alias("kept"),
        )
        .filter("valid")
    )
    # Where nothing differs, the pages are copies of one page and show no template.
    return classes.groupBy("site").agg(
        F.max("container")["label"].alias("container"),
        F.when(F.sum("repeated") < F.max("size"), F.flatten(F.collect_list("tokens"))).alias("template"),
        F.flatten(F.collect_list("kept")).alias("kept"),
    )


def extract_articles(pages: DataFrame) -> DataFrame:
    """The article text of every page: its blocks in order, with an empty line between them.

    pages needs page_id, url and html. Returns page_id, url, text and slots: for each slot of the
    site's template that the page fills, the element around it (place) and where its text lies in
    text (start, from 1, and length). Null or empty html gives an empty text. Pages without a url
    are treated as one site. Repeated rows each get their text, but count once in the template.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    site = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", site.alias("site"), F.col("html").cast("string").alias("html"))
    templates = site_templates(pages.select("site", F.xxhash64("html").alias("page"), "html"))
    return pages.join(templates, "site", "left").mapInArrow(
        _texts, f"page_id {id_type}, url string, text string, slots array<struct<place: string, start: int, length: int>>"
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, its slots and its length."""
    return extract_articles(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
