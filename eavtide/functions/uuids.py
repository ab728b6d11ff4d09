"""Canonical UUID text as column expressions, without a Python UDF.

A spelling is canonicalisable when, after dropping every ``urn:``, then every
``uuid:``, outer braces and every hyphen, 32 hex digits remain in any case.
The canonical text is lower-case 8-4-4-4-12.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_GROUPS = r"^(.{8})(.{4})(.{4})(.{4})(.{12})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uuid_hex(c: Column | str) -> Column:
    """The spelling with every ``urn:`` and ``uuid:``, outer braces and hyphens removed."""
    s = F.replace(F.replace(_col(c), F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    return F.replace(F.btrim(s, F.lit("{}")), F.lit("-"), F.lit(""))


def canonical_uuid(c: Column | str) -> Column:
    """Canonical lower-case 8-4-4-4-12 text, or null when the spelling is not a UUID (or null).

    ``unhex`` both checks the 32 hex digits (it is null for anything else)
    and normalises their case; one regex then inserts the hyphens. Spark does
    not share repeated sub-expressions across a projection, so callers that
    need the id more than once should store it as a column first.
    """
    h = uuid_hex(c)
    digits = F.lower(F.hex(F.when(F.length(h) == 32, F.unhex(h))))
    return F.regexp_replace(digits, _GROUPS, "$1-$2-$3-$4-$5")


def is_canonicalisable(c: Column | str) -> Column:
    """True for a non-null spelling that canonicalises; false for a non-null one that does not."""
    return F.when(_col(c).isNotNull(), canonical_uuid(c).isNotNull())


def canonical_uuid_text(text: str) -> str:
    """The same canonicalisation for one driver-side parameter; raises ValueError when invalid."""
    s = str(text).replace("urn:", "").replace("uuid:", "").strip("{}").replace("-", "")
    if not re.fullmatch(r"[0-9a-fA-F]{32}", s):
        raise ValueError(f"not a valid UUID: {text!r}")
    s = s.lower()
    return f"{s[:8]}-{s[8:12]}-{s[12:16]}-{s[16:20]}-{s[20:]}"


def name_uuid(prefix: str, name: Column | str) -> Column:
    """A deterministic id for a dimension name: the md5 of prefix + name, written 8-4-4-4-12.

    The same name gets the same id in every source, chunk and retry, so
    dimensions built independently agree without a lookup.
    """
    digest = F.md5(F.concat(F.lit(prefix), _col(name)))
    return F.regexp_replace(digest, _GROUPS, "$1-$2-$3-$4-$5")
