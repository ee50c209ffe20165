"""Column expressions for text: decoding, partition-value cleaning, paths and addresses.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflow.schema import PARTITION_COLUMNS, UNKNOWN

# Anything other than an ASCII letter, digit, hyphen or underscore is unsafe in a folder name.
UNSAFE_PATH_CHARS = "[^A-Za-z0-9_-]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: str | Column) -> Column:
    """Bytes to text as UTF-8, each invalid byte sequence becoming U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(_col(c).cast("string"))


def fill_unknown(c: str | Column) -> Column:
    """NULL becomes ``unknown``; every other value, the empty string included, is kept."""
    return F.coalesce(_col(c), F.lit(UNKNOWN))


def sanitize(c: str | Column) -> Column:
    """Each code point other than an ASCII letter, digit, ``-`` or ``_`` becomes one ``_``.

    Case is kept and runs are not collapsed, so ``St. X`` becomes ``St__X``; the mapping is lossy.
    """
    return F.regexp_replace(_col(c), UNSAFE_PATH_CHARS, "_")


def clean_partition_value(c: str | Column) -> Column:
    """The stored partition value: NULL to ``unknown``, sanitised, then empty to ``unknown``.

    An empty folder name would read back as NULL, so the table writer never stores one.
    """
    s = sanitize(fill_unknown(c))
    return F.when(s == "", F.lit(UNKNOWN)).otherwise(s)


def partition_path(cols: list[str] | None = None) -> Column:
    """Bare partition path, values joined by ``/``, e.g. ``India/Tamil_Nadu/Chennai``."""
    return F.concat_ws("/", *[F.col(c) for c in (cols or PARTITION_COLUMNS)])


def hive_path(cols: list[str] | None = None) -> Column:
    """Folder-style partition path, e.g. ``country=India/state=Tamil_Nadu/city=Chennai``."""
    parts = [F.concat(F.lit(f"{c}="), F.col(c)) for c in (cols or PARTITION_COLUMNS)]
    return F.concat_ws("/", *parts)


def single_line(c: str | Column) -> Column:
    """Each line feed becomes a comma and a space; NULL stays NULL."""
    return F.replace(_col(c), F.lit("\n"), F.lit(", "))


def is_blank(c: str | Column) -> Column:
    """True for a text that is empty or made only of JSON white space (space, tab, CR, LF)."""
    return _col(c).rlike("^[ \\t\\r\\n]*\\z")
