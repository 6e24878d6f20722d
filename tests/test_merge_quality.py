"""Merge previews and quality checks against their DuckDB statements."""

from __future__ import annotations

import pytest

from starflow.plans import extract, merge, quality
from starflow.sources.tables import read_feed, read_star
from tests.compare import assert_same, duckdb_rows


def staging_of(spark, tables_dir):
    return extract.extract_feed(read_feed(spark, tables_dir))


CASES = [
    ("merge_passenger", lambda sp, d: merge.merge_passenger(staging_of(sp, d), read_star(sp, d).passenger), merge.MERGE_PASSENGER_SQL),
    ("merge_airport", lambda sp, d: merge.merge_airport(staging_of(sp, d), read_star(sp, d).airport), merge.MERGE_AIRPORT_SQL),
    ("merge_flight_info", lambda sp, d: merge.merge_flight_info(staging_of(sp, d), read_star(sp, d).flight_info), merge.MERGE_FLIGHT_INFO_SQL),
    ("merge_flight_fact", lambda sp, d: merge.merge_flight_fact(staging_of(sp, d), read_star(sp, d)), merge.MERGE_FLIGHT_FACT_SQL),
    ("resolve_fact_keys", lambda sp, d: merge.resolve_fact_keys(staging_of(sp, d), read_star(sp, d)), merge.RESOLVE_FACT_KEYS_SQL),
    ("primary_key_check", lambda sp, d: quality.primary_key_check(read_star(sp, d)), quality.PRIMARY_KEY_CHECK_SQL),
    ("foreign_key_check", lambda sp, d: quality.foreign_key_check(read_star(sp, d)), quality.FOREIGN_KEY_CHECK_SQL),
    ("duplicate_fact_triples", lambda sp, d: quality.duplicate_fact_triples(read_star(sp, d).flight), quality.DUPLICATE_FACT_TRIPLES_SQL),
    ("airport_namesakes", lambda sp, d: quality.airport_namesakes(read_star(sp, d)), quality.AIRPORT_NAMESAKES_SQL),
    ("case_variant_passenger_ids", lambda sp, d: quality.case_variant_passenger_ids(read_star(sp, d)), quality.CASE_VARIANT_PASSENGER_IDS_SQL),
    (
        "changed_passenger_attributes",
        lambda sp, d: quality.changed_passenger_attributes(staging_of(sp, d), read_star(sp, d).passenger),
        quality.CHANGED_PASSENGER_ATTRIBUTES_SQL,
    ),
    ("flight_info_null_duplicates", lambda sp, d: quality.flight_info_null_duplicates(read_star(sp, d).flight_info), quality.FLIGHT_INFO_NULL_DUPLICATES_SQL),
    ("unused_dimension_rows", lambda sp, d: quality.unused_dimension_rows(read_star(sp, d)), quality.UNUSED_DIMENSION_ROWS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, fn, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), tables_dir, sql)


def test_surrogate_keys_continue_above_maximum(spark, sf001):
    star = read_star(spark, sf001)
    keyed = merge.surrogate_keys(staging_of(spark, sf001), star.flight_info)
    _, expected = duckdb_rows(sf001, merge.MERGE_FLIGHT_INFO_SQL)
    top = star.flight_info.agg({"flight_info_id": "max"}).first()[0]
    ids = sorted(r[0] for r in keyed.select("flight_info_id").collect())
    assert ids == list(range(top + 1, top + 1 + len(expected)))
    again = merge.surrogate_keys(staging_of(spark, sf001), star.flight_info)
    assert sorted(map(tuple, keyed.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
