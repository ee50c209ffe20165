"""A plain-Python model of message parsing and cleaning, used as a brute-force oracle."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

FIELDS = ["id", "firstname", "lastname", "email", "phone", "dob", "address", "city", "state", "zipcode", "country"]
UNSAFE = re.compile(r"[^A-Za-z0-9_-]")


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _single_quoted(t: str):
    """Parse an object written with single quotes (no escapes inside), else None."""
    s = t.strip()
    if not (s.startswith("{") and s.endswith("}")) or '"' in s:
        return None
    try:
        return json.loads(s.replace("'", '"'))
    except ValueError:
        return None


def parse(text):
    """(fields dict, corrupt) for one text."""
    if text is None or text.strip(" \t\r\n") == "":
        return {f: None for f in FIELDS}, False
    try:
        obj = json.loads(text)
    except ValueError:
        obj = _single_quoted(text)
        if obj is None:
            return {f: None for f in FIELDS}, True
    if not isinstance(obj, dict):
        return {f: None for f in FIELDS}, True
    return {f: _text(obj.get(f)) for f in FIELDS}, False


def reason(fields, corrupt):
    if corrupt:
        return "malformed"
    if fields["id"] is None or fields["id"] == "":
        return "missing_key"
    return None


def clean(v):
    s = UNSAFE.sub("_", "unknown" if v is None else v)
    return "unknown" if s == "" else s


def messages(folder: str) -> dict:
    """Distinct messages by position: position -> dict with text, fields, corrupt, reason."""
    out = {}
    for r in load(folder, "user_messages"):
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in out:
            out[pos]["copies"] += 1
            continue
        text = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        fields, corrupt = parse(text)
        out[pos] = dict(row=r, text=text, fields=fields, corrupt=corrupt, reason=reason(fields, corrupt), copies=1)
    return out
