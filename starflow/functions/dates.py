"""Departure dates arrive as text in one of three formats.

The formats are tried in a fixed order and the first one that reads the whole
text as a real calendar date wins. Day and month take one or two digits, the
year exactly four; anything else (two-digit years, times of day, outer
spaces, impossible dates) gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted departure date formats, in the order they are tried:
# (pattern name, whole-text regex, Spark datetime pattern).
DATE_FORMATS = (
    ("d-M-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
)


def _try_format(text: Column, regex: str, pattern: str) -> Column:
    # The regex pins the shape (so the year has exactly four digits); the
    # parser then rejects dates that do not exist. Year 0 is not a real year.
    parsed = F.try_to_date(text, pattern)
    return F.when(text.rlike(regex) & (F.year(parsed) >= 1), parsed)


def parse_departure_date(text: Column) -> Column:
    """The date read by the first matching format, else NULL."""
    return F.coalesce(*[_try_format(text, rx, pat) for _, rx, pat in DATE_FORMATS])


def departure_date_format(text: Column) -> Column:
    """Name of the first format that reads ``text``; NULL when none does."""
    out = None
    for name, rx, pat in DATE_FORMATS:
        hit = _try_format(text, rx, pat).isNotNull()
        out = F.when(hit, F.lit(name)) if out is None else out.when(hit, F.lit(name))
    return out
