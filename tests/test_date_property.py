"""Departure date parsing against a plain-Python reading of the same rules,
over generated date-like texts (made up for the test)."""

from __future__ import annotations

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starflow.functions.dates import departure_date_format, parse_departure_date

RULES = (
    ("d-M-yyyy", re.compile(r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})"), (0, 1, 2)),
    ("M/d/yyyy", re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"), (1, 0, 2)),
    ("yyyy-M-d", re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"), (2, 1, 0)),
)


def python_parse(text):
    for name, rx, (d, m, y) in RULES:
        hit = rx.fullmatch(text)
        if not hit:
            continue
        parts = hit.groups()
        try:
            return datetime.date(int(parts[y]), int(parts[m]), int(parts[d])), name
        except ValueError:
            continue
    return None, None


digits = st.text(alphabet="0123456789", min_size=1, max_size=5)
texts = st.one_of(
    st.tuples(digits, st.sampled_from(["-", "/", " ", "."]), digits, st.sampled_from(["-", "/"]), digits).map("".join),
    st.text(alphabet="0123456789-/ :", max_size=12),
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_dates_match_plain_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", parse_departure_date(F.col("t")).alias("d"), departure_date_format(F.col("t")).alias("f"))
    for row in got.collect():
        assert (row.d, row.f) == python_parse(row.t), row.t
