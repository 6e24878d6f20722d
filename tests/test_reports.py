"""Each report against its DuckDB statement, on clean and NULL-laden tables."""

from __future__ import annotations

import pytest

from starflow.plans import reports
from starflow.sources.tables import read_star
from tests.compare import assert_same

CASES = [
    ("table_row_counts", reports.table_row_counts, reports.TABLE_ROW_COUNTS_SQL),
    ("gender_share", reports.gender_share, reports.GENDER_SHARE_SQL),
    ("nationality_month_pivot", reports.nationality_month_pivot, reports.NATIONALITY_MONTH_PIVOT_SQL),
    ("flights_by_country", reports.flights_by_country, reports.FLIGHTS_BY_COUNTRY_SQL),
    ("top_airports", reports.top_airports, reports.TOP_AIRPORTS_SQL),
    ("flights_by_status", reports.flights_by_status, reports.FLIGHTS_BY_STATUS_SQL),
    ("top_countries", reports.top_countries, reports.TOP_COUNTRIES_SQL),
    ("top_continents", reports.top_continents, reports.TOP_CONTINENTS_SQL),
    ("top_gender_age", reports.top_gender_age, reports.TOP_GENDER_AGE_SQL),
    ("flights_by_month", reports.flights_by_month, reports.FLIGHTS_BY_MONTH_SQL),
    ("flight_detail_view", reports.flight_detail_view, reports.FLIGHT_DETAIL_VIEW_SQL),
    ("flight_airport_view", reports.flight_airport_view, reports.FLIGHT_AIRPORT_VIEW_SQL),
    ("nationality_peak_month", reports.nationality_peak_month, reports.NATIONALITY_PEAK_MONTH_SQL),
    ("distinct_passengers_by_airport", reports.distinct_passengers_by_airport, reports.DISTINCT_PASSENGERS_BY_AIRPORT_SQL),
    ("arrivals_by_code", reports.arrivals_by_code, reports.ARRIVALS_BY_CODE_SQL),
    ("flights_by_country_month", reports.flights_by_country_month, reports.FLIGHTS_BY_COUNTRY_MONTH_SQL),
    ("status_share_by_month", reports.status_share_by_month, reports.STATUS_SHARE_BY_MONTH_SQL),
    ("pilot_flight_counts", reports.pilot_flight_counts, reports.PILOT_FLIGHT_COUNTS_SQL),
    ("frequent_flyers", reports.frequent_flyers, reports.FREQUENT_FLYERS_SQL),
    ("age_band_by_continent", reports.age_band_by_continent, reports.AGE_BAND_BY_CONTINENT_SQL),
    ("top_routes", reports.top_routes, reports.TOP_ROUTES_SQL),
    ("flights_by_day", reports.flights_by_day, reports.FLIGHTS_BY_DAY_SQL),
    ("cancellation_rate_by_airport", reports.cancellation_rate_by_airport, reports.CANCELLATION_RATE_BY_AIRPORT_SQL),
    ("nationality_share", reports.nationality_share, reports.NATIONALITY_SHARE_SQL),
    ("passenger_retention", reports.passenger_retention, reports.PASSENGER_RETENTION_SQL),
]
ORDERED = {"nationality_month_pivot"}


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, name, fn, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(read_star(spark, tables_dir)), tables_dir, sql, ordered=name in ORDERED)
