"""Extract-side jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from starflow.plans import extract, feed_quality
from starflow.sources.tables import read_feed
from tests.compare import assert_same

CASES = [
    ("sentinel_filter", extract.sentinel_filter, extract.SENTINEL_FILTER_SQL),
    ("normalize_dates", extract.normalize_dates, extract.NORMALIZE_DATES_SQL),
    ("validate_feed", extract.violations, extract.VALIDATE_FEED_SQL),
    ("reject_invalid_files", extract.rejected_files, extract.REJECT_INVALID_FILES_SQL),
    ("extract_feed", extract.extract_feed, extract.EXTRACT_FEED_SQL),
    ("not_null_filter", lambda f: extract.not_null_filter(extract.extract_feed(f)), extract.NOT_NULL_FILTER_SQL),
    ("text_match_groups", extract.text_match_groups, extract.TEXT_MATCH_GROUPS_SQL),
    ("feed_profile", extract.feed_profile, extract.FEED_PROFILE_SQL),
    ("date_format_profile", extract.date_format_profile, extract.DATE_FORMAT_PROFILE_SQL),
    ("late_records", extract.late_records, extract.LATE_RECORDS_SQL),
    ("duplicate_records", extract.duplicate_records, extract.DUPLICATE_RECORDS_SQL),
    ("resent_files", extract.resent_files, extract.RESENT_FILES_SQL),
    ("load_lag_by_airport", feed_quality.load_lag_by_airport, feed_quality.LOAD_LAG_BY_AIRPORT_SQL),
    ("quarantine_summary", feed_quality.quarantine_summary, feed_quality.QUARANTINE_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_extract_matches_sql(spark, request, which, name, fn, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(read_feed(spark, tables_dir)), tables_dir, sql)
