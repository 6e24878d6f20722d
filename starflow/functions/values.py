"""Typing rules for feed values entering the staging table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Staging column widths in characters, by raw feed column name.
FEED_WIDTHS = {
    "passenger_id": 10,
    "first_name": 50,
    "last_name": 50,
    "gender": 10,
    "nationality": 50,
    "airport_name": 100,
    "country_code": 5,
    "country_name": 100,
    "airport_continent": 50,
    "continents": 50,
    "arrival_airport": 5,
    "pilot_name": 100,
    "flight_status": 20,
}

# An integer: optional minus sign and digits, between optional spaces.
_INTEGER_TEXT = r"^ *-?[0-9]+ *\z"


def is_blank(c: Column) -> Column:
    """True for an empty or spaces-only value (NULL for NULL)."""
    return F.trim(c) == ""


def parse_age(c: Column) -> Column:
    """Age as int: blank gives 0, integer text its value, anything else NULL."""
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(is_blank(c), F.lit(0))
        .when(c.rlike(_INTEGER_TEXT), F.trim(c).try_cast("int"))
    )


def age_is_invalid(c: Column) -> Column:
    """True when a non-NULL, non-blank age is not a 32-bit integer."""
    return c.isNotNull() & ~is_blank(c) & parse_age(c).isNull()


def too_long(c: Column, width: int) -> Column:
    """True when the value without trailing blanks exceeds ``width`` characters."""
    return c.isNotNull() & (F.length(F.rtrim(c)) > width)
