"""The text report: a banner and ten titled sections of delimited rows.

Each section is a blank line, its title, a rule of '-' as long as the title,
then one line per result row with the fields joined by ' | ' (NULL prints as
'None'; there is no header line). Results without an order of their own are
sorted by their keys so the text is reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.plans import reports
from starflow.sources.tables import Star

BANNER = "Flight report"
BANNER_RULE = "=" * 30

# Titles of the ten reports, in report order. The seventh is a fixed title that readers look for.
SECTION_TITLES = (
    "Rows per table",
    "Passengers by gender, in percent",
    "Flights per month by nationality",
    "Flights by country of departure",
    "Busiest airports of departure",
    "Scheduled flights by status",
    "Top 5 de los Países Más Visitados",
    "Busiest continents of departure",
    "Most frequent travellers by gender and age",
    "Flights by month of departure",
)


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("None"))


def row_lines(result: DataFrame, order: Sequence[Column], fields: Sequence[str] | None = None) -> DataFrame:
    """One ``(n, line)`` per result row, numbered from 1 in ``order``.

    Report results are aggregates bounded by the number of groups (countries,
    months, statuses), so numbering them in one window is cheap.
    """
    line = F.concat_ws(" | ", *[_text(c) for c in (fields or result.columns)])
    return result.select(line.alias("line"), F.row_number().over(Window.orderBy(*order)).alias("n"))


def section_lines(
    result: DataFrame, title: str, order: Sequence[Column], fields: Sequence[str] | None = None
) -> DataFrame:
    """``(line_no, line)`` of one report section: blank, title, rule, rows."""
    spark = result.sparkSession
    head = spark.createDataFrame(
        [(1, ""), (2, title), (3, "-" * len(title))], "line_no int, line string"
    )
    rows = row_lines(result, order, fields).select((F.col("n") + 3).cast("int").alias("line_no"), "line")
    return head.unionByName(rows)


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def _top(measure: str, *keys: str) -> list[Column]:
    return [F.col(measure).desc()] + _asc(*keys)


# Fixed line order of the table-count section.
TABLE_ORDER = ("PASSENGER", "AIRPORT", "FLIGHT_INFO", "FLIGHT")


def report_sections(star: Star) -> list[tuple[str, DataFrame, list[Column], list[str] | None]]:
    """The ten reports with their titles, line order and printed fields."""
    counts = reports.table_row_counts(star).withColumn(
        "__order", F.array_position(F.array(*map(F.lit, TABLE_ORDER)), F.col("table_name"))
    )
    return [
        (SECTION_TITLES[0], counts, [F.col("__order")], ["table_name", "row_count"]),
        (SECTION_TITLES[1], reports.gender_share(star), _asc("gender"), None),
        (SECTION_TITLES[2], reports.nationality_month_pivot(star), _asc("nationality"), None),
        (SECTION_TITLES[3], reports.flights_by_country(star), _asc("country_name"), None),
        (SECTION_TITLES[4], reports.top_airports(star), _top("total_passengers", "airport"), None),
        (SECTION_TITLES[5], reports.flights_by_status(star), _asc("status"), None),
        (SECTION_TITLES[6], reports.top_countries(star), _top("total_visits", "country"), None),
        (SECTION_TITLES[7], reports.top_continents(star), _top("total_visits", "continent"), None),
        (SECTION_TITLES[8], reports.top_gender_age(star), _top("total_passengers", "gender", "age"), None),
        (SECTION_TITLES[9], reports.flights_by_month(star), _asc("month_year"), None),
    ]


def report_lines(star: Star) -> DataFrame:
    """``(section, line_no, line)`` of the whole report; section 0 is the banner."""
    spark = star.flight.sparkSession
    out = spark.createDataFrame([(0, 1, BANNER), (0, 2, BANNER_RULE)], "section int, line_no int, line string")
    for i, (title, result, order, fields) in enumerate(report_sections(star), start=1):
        lines = section_lines(result, title, order, fields)
        out = out.unionByName(lines.select(F.lit(i).alias("section"), "line_no", "line"))
    return out


def render_top_countries(star: Star, k: int = 5) -> DataFrame:
    """The top-countries report as one section of ``(line_no, line)``."""
    return section_lines(reports.top_countries(star, k), SECTION_TITLES[6], _top("total_visits", "country"))
