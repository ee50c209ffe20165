"""JSON record codecs as column expressions.

Parsing uses ``from_json`` with the declared record schema, which gives exactly the wanted
semantics: names match exactly, single quotes are allowed, a number, boolean or nested value
becomes its compact JSON text, a repeated field keeps its last value and extra fields are
dropped. The parser ignores what follows a complete value, so the text is parsed as the first of two
array elements: only if the second is the marker put there was the text exactly one object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.text import is_blank
from keyflow.schema import MALFORMED, MISSING_KEY, RECORD_FIELDS, RECORD_SCHEMA

_END = "_end"
_PARSE_SCHEMA = T.ArrayType(T.StructType(RECORD_SCHEMA.fields + [T.StructField(_END, T.StringType(), True)]))


def parse_record(text: str | Column) -> Column:
    """Parse JSON text into a struct of the record fields plus a ``corrupt`` flag.

    ``corrupt`` is true when the text is not one JSON object (bad syntax, truncated, an array,
    ``null`` or junk). NULL, empty or all-white-space text parses to NULL fields and is not corrupt.
    The fields read the parsed struct directly (``from_json`` gives NULL for blank text), so the
    parse appears unconditionally and subexpression elimination evaluates it once per row.
    """
    t = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(t).cast("string")  # which the text itself can't contain
    marked = F.from_json(F.concat(F.lit("["), t, F.lit(f',{{"{_END}":"'), mark, F.lit('"}]')), _PARSE_SCHEMA)
    record = F.get(marked, F.lit(0))
    fields = [record[f].alias(f) for f in RECORD_FIELDS]
    one_object = record.isNotNull() & (F.size(marked) == 2) & F.get(marked, F.lit(1))[_END].eqNullSafe(mark)
    corrupt = ~F.coalesce(one_object, F.lit(False)) & t.isNotNull() & ~is_blank(t)
    return F.struct(*fields, corrupt.alias("corrupt"))


def reject_reason(parsed: Column) -> Column:
    """``malformed``, ``missing_key`` or NULL for an accepted record.

    A record needs a non-empty id; an id of only spaces is kept, since keys are not trimmed.
    """
    return (
        F.when(parsed["corrupt"], F.lit(MALFORMED))
        .when(parsed["id"].isNull() | (parsed["id"] == ""), F.lit(MISSING_KEY))
        .otherwise(F.lit(None).cast("string"))
    )


def encode_record(fields: list[str] | None = None) -> Column:
    """The record as JSON text with every field present, NULL fields written as ``null``."""
    cols = fields or RECORD_FIELDS
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def strip_line(line: str | Column) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return from a line."""
    c = F.col(line) if isinstance(line, str) else line
    no_bom = F.regexp_replace(c, "^\\uFEFF", "")
    return F.regexp_replace(no_bom, "\\r\\z", "")
