"""Warehouse jobs, rendering and sketches on the smallest tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import starflow.jobs as jobs
from starflow.plans import extract, render, reports
from starflow.sources.tables import read_feed, read_star
from tests.compare import duckdb_rows
from tests.sequential_load import k, load_sequentially

STAR = ("passenger", "airport", "flight_info", "flight")


def sequential(spark, tables_dir, star=None, **rules):
    feed = read_feed(spark, tables_dir)
    bad = {r[0] for r in extract.bad_file_names(feed).collect()}
    staged = [r.asDict() for r in extract.staged_records(feed, extract.bad_file_names(feed)).collect()]
    files = sorted(feed.select("feed_file", "received_at").distinct().collect(), key=lambda r: (r[1], r[0]))
    star = star or read_star(spark, tables_dir)
    given = {t: [r.asDict() for r in star.table(t).collect()] for t in STAR}
    return load_sequentially(staged, [(f, f not in bad) for f, _ in files], given, **rules)


def as_dict(df, value="rows_after"):
    return {r["table_name"]: r[value] for r in df.collect()}


@pytest.mark.parametrize(
    "job,rules",
    [
        (jobs.load_feed_incremental, {}),
        (jobs.load_feed_null_safe, {"null_safe": True}),
        (jobs.load_feed_airport_by_country, {"by_country": True}),
    ],
    ids=["default", "null_safe", "by_country"],
)
def test_load_jobs_match_file_by_file(spark, sf0001, job, rules):
    counts, _ = sequential(spark, sf0001, **rules)
    assert as_dict(job(spark, sf0001)) == {t.upper(): counts[t] for t in STAR}


def test_null_safe_load_never_adds_more_flights(spark, sf0001):
    plain = as_dict(jobs.load_feed_incremental(spark, sf0001))
    safe = as_dict(jobs.load_feed_null_safe(spark, sf0001))
    assert safe["FLIGHT_INFO"] <= plain["FLIGHT_INFO"]
    assert {t: v for t, v in safe.items() if t != "FLIGHT_INFO"} == {
        t: v for t, v in plain.items() if t != "FLIGHT_INFO"
    }


def test_file_audit_matches_file_by_file(spark, sf0001):
    _, audit = sequential(spark, sf0001)
    got = {
        r.feed_file: (r.outcome, r.new_passengers, r.new_airports, r.new_flight_infos, r.new_flights)
        for r in jobs.file_load_audit(spark, sf0001).collect()
    }
    assert got == audit


def test_replay_adds_only_null_flights(spark, sf0001):
    added = as_dict(jobs.replay_file(spark, sf0001), "rows_added")
    assert added["PASSENGER"] == added["AIRPORT"] == added["FLIGHT"] == 0
    audit = jobs.file_load_audit(spark, sf0001).where("outcome = 'loaded'")
    feed = read_feed(spark, sf0001)
    files = feed.select("feed_file", "received_at").distinct().join(audit.select("feed_file"), "feed_file")
    last = sorted(files.collect(), key=lambda r: (r[1], r[0]))[-1][0]
    staged = extract.staged_records(feed).where(F.col("feed_file") == last).collect()
    nulls = {
        (k(r.pilot_name), r.departure_date, k(r.arrival_airport), k(r.status))
        for r in staged
        if r.pilot_name is not None and None in (r.departure_date, r.arrival_airport, r.status)
    }
    assert added["FLIGHT_INFO"] == len(nulls)


def test_resume_equals_uninterrupted_load(spark, sf0001):
    resumed = as_dict(jobs.resume_interrupted_load(spark, sf0001), "row_count")
    assert resumed == as_dict(jobs.load_feed_incremental(spark, sf0001))


def test_create_model_keeps_rows(spark, sf0001):
    out = jobs.create_model(spark, sf0001).collect()
    star = read_star(spark, sf0001)
    assert {r.table_name for r in out} == {t.upper() for t in STAR}
    for r in out:
        assert r.row_count == star.table(r.table_name.lower()).count()
    flight = [(r.ordinal, r.column_name, r.data_type) for r in out if r.table_name == "FLIGHT"]
    assert sorted(flight) == [(1, "id", "bigint"), (2, "passenger_id", "string"), (3, "airport_id", "bigint"), (4, "flight_info_id", "bigint")]


def test_drop_model_keeps_staging(spark, sf0001):
    out = {r.table_name: r.exists_after for r in jobs.drop_model(spark, sf0001).collect()}
    assert out == {"PASSENGER": False, "AIRPORT": False, "FLIGHT_INFO": False, "FLIGHT": False, "STAGING": True}


def test_render_top_countries_section(spark, sf001):
    lines = [r.line for r in jobs.render_report_section(spark, sf001).orderBy("line_no").collect()]
    title = "Top 5 de los Países Más Visitados"
    assert lines[:3] == ["", title, "-" * 33]
    _, expected = duckdb_rows(sf001, reports.TOP_COUNTRIES_SQL)
    assert lines[3:] == [f"{'None' if c is None else c} | {n}" for c, n in expected]


def test_report_bundle_layout(spark, sf0001):
    lines = jobs.report_bundle(spark, sf0001).orderBy("section", "line_no").collect()
    assert [r.line for r in lines[:2]] == [render.BANNER, "=" * 30]
    titles = [r.line for r in lines if r.line_no == 2 and r.section > 0]
    assert titles == list(render.SECTION_TITLES)
    counts = [r.line for r in lines if r.section == 1 and r.line_no > 3]
    assert [c.split(" | ")[0] for c in counts] == ["PASSENGER", "AIRPORT", "FLIGHT_INFO", "FLIGHT"]


def test_approx_distinct_passengers_within_bound(spark, sf001):
    _, exact = duckdb_rows(
        sf001,
        """SELECT min(a.country_name), count(DISTINCT rtrim(f.passenger_id, ' '))
           FROM flight f JOIN airport a ON f.airport_id = a.airport_id GROUP BY lower(rtrim(a.country_name, ' '))""",
    )
    got = {r.country_name: r.est_passengers for r in jobs.approx_distinct_passengers_by_country(spark, sf001).collect()}
    assert set(got) == {c for c, _ in exact}
    for country, n in exact:
        if n < 100:
            assert got[country] == n
        else:
            assert abs(got[country] - n) <= 0.05 * n


def test_approx_top_airports_bounds(spark, sf001):
    _, exact = duckdb_rows(
        sf001,
        "SELECT min(airport_name), count(*) FROM flight_feed WHERE airport_name IS NOT NULL "
        "GROUP BY lower(rtrim(airport_name, ' '))",
    )
    total = sum(n for _, n in exact)
    got = {r.airport_name: r.est_records for r in jobs.approx_top_airports(spark, sf001).collect()}
    for name, n in exact:
        if n >= 0.02 * total:
            assert name in got
        if n < 0.01 * total:
            assert name not in got
        if name in got:
            assert abs(got[name] - n) <= 0.01 * n


def test_approx_age_quantiles_rank_bounds(spark, sf001):
    people = read_star(spark, sf001).passenger.collect()
    groups = {}
    for r in people:
        groups.setdefault(k(r.gender), []).append(r.age)
    got = {k(r.gender): r for r in jobs.approx_age_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, ages in groups.items():
        row = got[key]
        assert row.passengers == len(ages)
        values = sorted(a for a in ages if a is not None)
        n = len(values)
        for q, v in ((0.5, row.median_age), (0.9, row.p90_age)):
            if n == 0:
                assert v is None
                continue
            lo, hi = max(1, math.ceil((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert v in values[lo - 1 : hi]


def test_report_is_replaced_and_appended_to_in_order(spark, sf0001):
    wh = jobs.new_warehouse(spark)
    for _ in range(2):
        lines = jobs.report_bundle(spark, sf0001, wh)
    for number in range(2):
        section = spark.createDataFrame([(2, "row"), (1, f"title {number}")], "line_no int, line string")
        wh.write_report(section, append=True)
    expected = [r.line for r in lines.orderBy("section", "line_no").collect()]
    stored = wh.table("report").withColumn("at", F.monotonically_increasing_id()).orderBy("section", "at").collect()
    assert [r.line for r in stored] == [*expected, "title 0", "row", "title 1", "row"]


def test_load_from_staging_adds_what_the_combined_job_adds(spark, sf0001):
    added = jobs.load_feed_incremental(spark, sf0001).where("table_name = 'FLIGHT'").first().rows_added
    assert jobs.load_from_staging(spark, sf0001).count() == added
