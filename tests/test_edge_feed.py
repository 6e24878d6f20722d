"""Hand-built feeds for the load rules one at a time.

All names, ids and values here are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from starflow.functions.dates import departure_date_format, parse_departure_date
from starflow.functions.values import age_is_invalid, parse_age
from starflow.plans import extract
from starflow.sources.tables import FEED_FIELDS, FEED_SCHEMA

# Nine made-up records: case-variant ids, a pilot spelled with other case and
# a trailing blank, two airports sharing a name, a blank age, a quoted name,
# an impossible date, both placeholder arrivals and a blank arrival.
NINE = [
    ("aB1", "Ana", "Ruiz", "Female", "30", "Peru", "Alpha", "PE", "Peru", "SAM", "South America", "03-04-2022", "AAA", "Pat One", "On Time"),
    ("aB1", "Ana", "Ruiz", "Female", "30", "Peru", "Alpha", "PE", "Peru", "SAM", "South America", "4/3/2022", "AAA", "Pat One", "On Time"),
    ("Ab1", "Bo", "Li", "Male", "41", "China", "Alpha", "PE", "Peru", "SAM", "South America", "2022-04-03", "AAA", "PAT ONE ", "On Time"),
    ("c2", "Cy", "Oh", "Male", "41", "China", "Twin", "US", "United States", "NAM", "North America", "1/15/2022", "BBB", "Pat Two", "Delayed"),
    ("d3", "Di", "Ng", "Female", "", "Chile", "Twin", "CA", "Canada", "NAM", "North America", "2023-02-01", "CCC", "Pat Two", "Cancelled"),
    ("e4", "Ed", "Po", "Male", "55", "Kenya", 'Gamma, "Intl"', "KE", "Kenya", "AF", "Africa", "31-02-2022", "DDD", "Pat Three", "Delayed"),
    ("f5", "Fe", "Ma", "Female", "22", "Peru", "Alpha", "PE", "Peru", "SAM", "South America", "5/5/2022", "0", "Pat One", "On Time"),
    ("g6", "Gil", "Su", "Male", "63", "Peru", "Alpha", "PE", "Peru", "SAM", "South America", "5/6/2022", "-", "Pat One", "On Time"),
    ("h7", "Hu", "Peña", "Male", "19", "Peru", "Delta", "NA", "Namibia", "AF", "Africa", "12/31/2022", "", "Pat Four", "On Time"),
]


def feed_of(spark, files):
    """Feed rows from {file name: (received day, [records])}."""
    rows = []
    for name, (day, records) in files.items():
        at = datetime.datetime(2024, 1, day)
        rows += [(name, i, at, *rec) for i, rec in enumerate(records, start=1)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def version(pid, age):
    return (pid, "Zed", "Made", "Male", age, "Peru", "Alpha", "PE", "Peru", "SAM", "South America", "2022-01-01", "AAA", "Pat", "On Time")


@pytest.mark.parametrize(
    "text,expected,fmt",
    [
        ("3-4-2022", datetime.date(2022, 4, 3), "d-M-yyyy"),
        ("03-04-2022", datetime.date(2022, 4, 3), "d-M-yyyy"),
        ("3/4/2022", datetime.date(2022, 3, 4), "M/d/yyyy"),
        ("2022-3-4", datetime.date(2022, 3, 4), "yyyy-M-d"),
        ("3/4/22", None, None),
        ("12-25-2022", None, None),
        ("25/12/2022", None, None),
        ("31-02-2022", None, None),
        (" 3/4/2022", None, None),
        ("2022-03-04 10:00:00", None, None),
        ("", None, None),
        ("0000-01-01", None, None),
    ],
)
def test_date_formats(spark, text, expected, fmt):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_departure_date(F.col("t")).alias("d"), departure_date_format(F.col("t")).alias("f")
    ).first()
    assert (row.d, row.f) == (expected, fmt)


@pytest.mark.parametrize(
    "text,value,invalid",
    [("42", 42, False), (" 42 ", 42, False), ("-3", -3, False), ("", 0, False), ("   ", 0, False), (None, None, False),
     ("x", None, True), ("7.5", None, True), ("+5", None, True), ("99999999999", None, True)],
)
def test_age_rules(spark, text, value, invalid):
    row = spark.createDataFrame([(text,)], "a string").select(
        parse_age(F.col("a")).alias("v"), age_is_invalid(F.col("a")).alias("bad")
    ).first()
    assert (row.v, bool(row.bad)) == (value, invalid)


def test_sentinels_match_exactly(spark):
    arrivals = ["0", "-", "", None, "00", "0 ", " 0", "--"]
    records = [NINE[0][:12] + (a,) + NINE[0][13:] for a in arrivals]
    kept = extract.sentinel_filter(feed_of(spark, {"a.csv": (1, records)}))
    assert sorted(r.record_no for r in kept.collect()) == [3, 4, 5, 6, 7, 8]


def test_feed_fields_order_is_complete():
    assert len(FEED_FIELDS) == 15 and len(NINE[0]) == 15


def test_age_with_line_break_is_invalid(spark):
    from starflow.functions.values import age_is_invalid, parse_age

    ages = spark.createDataFrame([("42\n",), (" 42 ",)], "age string")
    rows = ages.select(parse_age(ages["age"]).alias("age"), age_is_invalid(ages["age"]).alias("invalid")).collect()
    assert [tuple(r) for r in rows] == [(None, True), (42, False)]
