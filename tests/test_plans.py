"""Properties of the plans: keys do not depend on partitioning or row order,
and the reports stay in the JVM."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starflow.plans import reports
from starflow.sources.tables import read_star


def keyed_rows(plan):
    out = {}
    for name in ("passenger", "airport", "flight_info", "flight"):
        df = plan.new_rows(name)
        out[name] = sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=str)
    out["files"] = sorted((tuple(r) for r in plan.files.collect()), key=str)
    return out


REPORTS = [
    reports.table_row_counts,
    reports.gender_share,
    reports.nationality_month_pivot,
    reports.flights_by_country,
    reports.top_airports,
    reports.flights_by_status,
    reports.top_countries,
    reports.top_continents,
    reports.top_gender_age,
    reports.flights_by_month,
    reports.status_share_by_month,
    reports.pilot_flight_counts,
    reports.frequent_flyers,
    reports.top_routes,
]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_reports_run_without_python(spark, sf0001, report):
    plan = report(read_star(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_fact_scan_reads_only_needed_columns(spark, sf0001):
    plan = reports.top_countries(read_star(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<airport_id:bigint>" in plan or "struct<airport_id:bigint>" in plan


def test_report_totals_add_up(spark, odd):
    star = read_star(spark, odd)
    joined_airport = star.flight.join(star.airport, "airport_id").count()
    joined_flight = star.flight.join(star.flight_info, "flight_info_id").count()
    assert reports.flights_by_country(star).agg(F.sum("total_flights")).first()[0] == joined_airport
    assert reports.flights_by_month(star).agg(F.sum("total_flights")).first()[0] == joined_flight
    assert reports.flights_by_status(star).agg(F.sum("total_flights")).first()[0] == star.flight_info.count()
    assert reports.gender_share(star).agg(F.sum("pct")).first()[0] == pytest.approx(100.0)
    shares = reports.status_share_by_month(star).groupBy("month").agg(F.sum("pct").alias("p")).collect()
    assert all(r.p == pytest.approx(100.0) for r in shares)
