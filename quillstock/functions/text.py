"""Text normalisation shared by matching, grouping and cleaning jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, non-breaking and full-width spaces included.
WS = r"(?U)\s"


def strip_unicode(c: Column | str) -> Column:
    """Trim Unicode white space from both ends (``str.strip()`` semantics)."""
    c = F.col(c) if isinstance(c, str) else c
    # Most texts have nothing to trim: their first and last characters show it without a search through the whole text.
    ends = F.concat(F.substring(c, 1, 1), F.substring(c, -1, 1))
    return F.when(ends.rlike(WS), F.regexp_replace(c, r"(?U)^\s+|\s+$", "")).otherwise(c)


def norm_key(c: Column | str) -> Column:
    """Trimmed and lower-cased text, the grouping key for moods, events and descriptions."""
    return F.lower(strip_unicode(c))


def split_ws(c: Column | str) -> Column:
    """Split on runs of Unicode white space, dropping empty pieces."""
    c = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(strip_unicode(c), r"(?U)\s+"), lambda t: t != "")


def like_pattern(term: Column) -> Column:
    """A search term as a LIKE pattern: ``%`` and ``_`` stay wild, a backslash is literal."""
    return F.concat(F.lit("%"), F.regexp_replace(term, r"\\", r"\\\\"), F.lit("%"))
