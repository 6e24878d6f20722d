"""How the warehouse compares text.

Passenger ids are case-sensitive and ignore trailing blanks. All other text
ignores letter case and trailing blanks but keeps accents and leading blanks.
Groups of equal values are shown by their binary-smallest spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_key(c: str | Column) -> Column:
    """Match key of a passenger id: trailing blanks removed, case kept."""
    return F.rtrim(_col(c))


def text_key(c: str | Column) -> Column:
    """Match key of other text: trailing blanks removed, then lower-cased."""
    return F.lower(F.rtrim(_col(c)))
