"""Text predicates and name normal forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def starts_with_ci(c, prefix: str) -> Column:
    """Case-insensitive prefix test (``lower(c) LIKE 'prefix%'``); accented letters are other letters."""
    return F.lower(_col(c)).startswith(prefix.lower())


def contains_text(c, text: str) -> Column:
    """Substring test (``c LIKE '%text%'``)."""
    return _col(c).contains(text)


def normal_name(c, collapse_inner: bool = False) -> Column:
    """Lower-cased name without leading/trailing white space; optionally inner runs collapsed to one blank."""
    out = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    if collapse_inner:
        out = F.regexp_replace(out, r"\s+", " ")
    return F.lower(out)
