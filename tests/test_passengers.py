"""Passenger versions, flight manifests and the reasons for missing facts."""

from __future__ import annotations

import datetime

import starflow.jobs as jobs
from starflow.functions.dates import parse_departure_date
from starflow.plans.passengers import PASSENGER_HISTORY_SQL, flight_manifest
from starflow.sources.tables import STAR_SCHEMAS, Star, read_feed
from tests.compare import assert_same


def test_passenger_history_matches_sql(spark, odd):
    assert_same(jobs.passenger_history(spark, odd), odd, PASSENGER_HISTORY_SQL)


def test_manifest_is_in_language_order(spark):
    # Made-up passengers; the id's last digit gives the expected place.
    names = [(None, "Z"), ("", "Z"), (" ", "a"), ("de Wit", ""), ("Dewit", ""), ("evora", "B"), ("Évora", "A"), ("Ezra", "A"), ("EZRA ", "b"), ("Zola", "é")]
    names[1], names[2] = names[2], names[1]
    passengers = [(f"P{n}" + " " * (n % 2), first, last, None, 1, None) for n, (last, first) in enumerate(names)]
    facts = [(n, f"P{n % 10}", 1, flight) for n in range(20) for flight in (1, 2)] + [(99, "P77", 1, 1), (98, "P1", 1, 7)]
    rows = {"passenger": passengers, "airport": [], "flight_info": [(1, "Max", None, "CUZ", None), (2, "Max", None, "LIM", None)], "flight": facts}
    star = Star(**{name: spark.createDataFrame(rows[name], schema) for name, schema in STAR_SCHEMAS.items()})
    found = {(row.flight_info_id, row.position): row.passenger_id.strip() for row in flight_manifest(star).collect()}
    assert found == {(flight, n + 1): f"P{n}" for flight in (1, 2) for n in range(10)}


def test_every_record_has_a_fact_or_a_reason(spark, sf0001):
    """Reasons follow the files' outcomes; records without a reason have their fact after the load."""
    warehouse, outcome = jobs._load(spark, sf0001)
    outcomes = {row.feed_file: row.outcome for row in outcome.files.collect()}
    trimmed = lambda value: None if value is None else value.rstrip(" ")
    key = lambda value: None if value is None else trimmed(value).lower()
    airports = {row.airport_id: key(row.name) for row in warehouse.table("airport").collect()}
    flights = {r.flight_info_id: (key(r.pilot_name), r.departure_date, key(r.arrival_airport), key(r.status)) for r in warehouse.table("flight_info").collect()}
    facts = {(trimmed(r.passenger_id), airports[r.airport_id], flights.get(r.flight_info_id)) for r in warehouse.table("flight").collect()}
    expected = {}
    for r in read_feed(spark, sf0001).withColumn("date", parse_departure_date(jobs.F.col("departure_date"))).collect():
        needed = (r.passenger_id, r.airport_name, r.pilot_name, r.arrival_airport, r.flight_status)
        if r.arrival_airport in ("0", "-"):
            reason = "placeholder"
        elif outcomes[r.feed_file] != "loaded":
            reason = outcomes[r.feed_file]
        elif None in needed:
            reason = "null_value"
        elif r.date is None:
            reason = "no_date"
        else:
            flight = (key(r.pilot_name), r.date, key(r.arrival_airport), key(r.flight_status))
            assert (trimmed(r.passenger_id), key(r.airport_name), flight) in facts
            continue
        expected[r.feed_file, r.record_no] = reason
    assert {(r.feed_file, r.record_no): r.reason for r in jobs.unloaded_records(spark, sf0001).collect()} == expected
    assert set(expected.values()) >= {"placeholder", "rejected_extract", "no_date"}
