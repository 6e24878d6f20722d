"""Spelling variants and namesakes: one nationality is one row, namesake airports are rows of their own."""

from __future__ import annotations

import datetime

from starflow.plans.extract import staged_records
from starflow.plans.merge import merge_flight_fact
from starflow.plans.reports import nationality_peak_month
from starflow.sources.tables import STAR_SCHEMAS, Star, read_feed, read_star
from starflow.sources.warehouse import Warehouse
from starflow.session import run_dir


def test_spellings_of_a_nationality_share_a_row(spark):
    """Made-up passengers of one country, spelt differently in different months."""
    people = [("A", "x", "y", "", 1, "PERU"), ("B", "x", "y", "", 1, "Peru")]
    dates = [datetime.date(2022, 1, 5), datetime.date(2022, 2, 5)]
    tables = {
        "passenger": [dict(zip(("passenger_id", "first_name", "last_name", "gender", "age", "nationality"), p)) for p in people],
        "flight_info": [dict(flight_info_id=k, pilot_name="p", departure_date=d, arrival_airport="X", status="s") for k, d in enumerate(dates)],
        "flight": [dict(id=k, passenger_id="AB"[k // 2], airport_id=1, flight_info_id=k // 2) for k in range(3)],
        "airport": [],
    }
    star = Star(**{name: spark.createDataFrame(rows, STAR_SCHEMAS[name]) for name, rows in tables.items()})
    assert [tuple(r) for r in nationality_peak_month(star).collect()] == [("PERU", "2022-01", 2, 3)]


def test_each_namesake_airport_gives_a_fact(spark, odd):
    facts = merge_flight_fact(staged_records(read_feed(spark, odd)), read_star(spark, odd))
    assert facts.count() == 30_418


def test_dropped_model_forgets_its_loads(spark):
    warehouse = Warehouse(spark, "dropped_model", run_dir(spark, "warehouse"))
    warehouse.create_model()
    warehouse.load_log()
    assert warehouse.exists("load_log")
    warehouse.drop_model()
    assert not warehouse.exists("load_log")
