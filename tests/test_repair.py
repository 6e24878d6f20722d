"""Repair of the star: equal to SQL, lasting, and safe to stop."""

from __future__ import annotations

import starflow.jobs as jobs
from starflow.plans.quality import duplicate_fact_triples, flight_info_null_duplicates, foreign_key_check
from starflow.plans.repair import REPAIR_STAR_SQL, repair_star
from starflow.sources.tables import STAR_SCHEMAS, Star
from tests.compare import assert_same


def test_repaired_star_has_no_faults_and_stays(spark, sf0001):
    warehouse = jobs.new_warehouse(spark, sf0001)
    before = warehouse.table("flight").count()
    assert foreign_key_check(warehouse.star()).count() > 0
    assert_same(jobs.repair_star(spark, sf0001, warehouse), sf0001, REPAIR_STAR_SQL)
    star = warehouse.star()
    assert [check.count() for check in (foreign_key_check(star), duplicate_fact_triples(star.flight), flight_info_null_duplicates(star.flight_info))] == [0] * 3
    removed = spark.read.parquet(f"{warehouse.location}/_removed_facts")
    assert removed.count() == before - star.flight.count()
    assert removed.where("reason IS NULL").count() == 0
    rows = [{tuple(row) for row in star.table(name).collect()} for name in ("flight", "flight_info")]

    # As after a stop between the two renames: the complete new table is there, the old one is set aside.
    warehouse._rename("flight", "flight_next")
    warehouse._finish_replacement("flight")
    jobs.repair_star(spark, sf0001, warehouse)
    assert [{tuple(row) for row in warehouse.table(name).collect()} for name in ("flight", "flight_info")] == rows


def test_reasons_and_moves(spark):
    # Made-up facts: flight 2 equals flight 1; passenger, airport and flight 9 do not exist.
    rows = {
        "passenger": [("P1 ", "Ann", "Lee", None, 4, None)],
        "airport": [(1, "Lima", None, None, None, None)],
        "flight_info": [(1, "Max", None, "CUZ", None), (2, "MAX ", None, "cuz", None), (3, "Max", None, "CUZ", "On Time")],
        "flight": [(1, "P1", 1, 2), (2, "P1  ", 1, 1), (3, "p1", 1, 1), (4, "P1", 9, 1), (5, "P1", 1, 9), (6, "P1", 1, 3)],
    }
    star = Star(**{name: spark.createDataFrame(rows[name], schema) for name, schema in STAR_SCHEMAS.items()})
    repaired = repair_star(star)
    assert sorted(map(tuple, repaired.flight.collect())) == [(1, "P1", 1, 1), (6, "P1", 1, 3)]
    assert {row.id: row.reason for row in repaired.removed.collect()} == {2: "repeated", 3: "no_passenger", 4: "no_airport", 5: "no_flight_info"}
    assert sorted(row.flight_info_id for row in repaired.flight_info.collect()) == [1, 3]
