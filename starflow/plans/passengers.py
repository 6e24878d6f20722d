"""Passengers over time and by flight: dated versions of their attributes, and manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.text import id_key, text_key
from starflow.functions.values import is_blank
from starflow.plans.extract import STAGING_SQL
from starflow.sources.tables import Star

ATTRIBUTES = ("first_name", "last_name", "gender", "age", "nationality")

# Language order: the Unicode Collation Algorithm with accents, without case and trailing blanks.
LANGUAGE_ORDER = "UNICODE_CI_RTRIM"


def _known(name: str) -> Column:
    """The attribute where it says something: NULL, blank text and age 0 are unknown."""
    value = F.col(name)
    return F.when(value != 0, value) if name == "age" else F.when(~is_blank(value), value)


def passenger_history(staged: DataFrame, passengers: DataFrame) -> DataFrame:
    """Every version of each passenger's attributes with the time from which it held.

    The stored row comes first, then the staged ones (with ``received_at``) in
    order of receipt. An unknown attribute keeps its latest known value. A new
    version begins where an attribute changes, ignoring case and trailing
    blanks. ``records`` counts a version's staged rows. Rows without id are left out.
    """
    place = ["source", "received_at", "feed_file", "record_no", "stored_id"]
    none = {"received_at": "timestamp", "feed_file": "string", "record_no": "int"}
    stored = passengers.select(
        id_key("passenger_id").alias("passenger_id"), *ATTRIBUTES,
        F.lit(0).alias("source"), *[F.lit(None).cast(kind).alias(name) for name, kind in none.items()], F.col("passenger_id").alias("stored_id"),
    )
    delivered = staged.select(
        id_key("passenger_id").alias("passenger_id"), *ATTRIBUTES, F.lit(1).alias("source"), *none, F.lit(None).cast("string").alias("stored_id")
    )
    in_order = Window.partitionBy("passenger_id").orderBy(*place)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    rows = stored.unionByName(delivered).where("passenger_id IS NOT NULL")
    rows = rows.select("passenger_id", *place, *[F.last(_known(name), ignorenulls=True).over(so_far).alias(name) for name in ATTRIBUTES])
    now = F.struct(*[F.col(name) if name == "age" else text_key(name).alias(name) for name in ATTRIBUTES])
    changes = rows.withColumn("now", now).withColumn("before", F.lag("now").over(in_order))
    numbered = changes.withColumn("version", F.count_if(~F.col("now").eqNullSafe(F.col("before"))).over(so_far).cast("int"))
    first = F.min_by(F.struct(*ATTRIBUTES, "received_at"), F.struct(*place)).alias("first")
    versions = numbered.groupBy("passenger_id", "version").agg(first, F.sum("source").cast("long").alias("records"))
    following = F.lead("first.received_at").over(Window.partitionBy("passenger_id").orderBy("version"))
    return versions.select(
        "passenger_id", "version", *[f"first.{name}" for name in ATTRIBUTES],
        F.col("first.received_at").alias("valid_from"), following.alias("valid_to"), "records",
    )


_SQL_KNOWN = ", ".join(
    f"last_value({known} IGNORE NULLS) OVER so_far AS {name}"
    for name in ATTRIBUTES
    for known in ["nullif(age, 0)" if name == "age" else f"CASE WHEN trim({name}, ' ') <> '' THEN {name} END"]
)
_SQL_NOW = "row(" + ", ".join("age" if name == "age" else f"lower(rtrim({name}, ' '))" for name in ATTRIBUTES) + ")"
_SQL_PLACE = "source, received_at, feed_file, record_no, stored_id"
PASSENGER_HISTORY_SQL = f"""
WITH staged AS ({STAGING_SQL}),
received AS (SELECT DISTINCT feed_file, received_at FROM flight_feed),
given AS (
  SELECT rtrim(passenger_id, ' ') AS pid, {", ".join(ATTRIBUTES)}, 0 AS source, NULL::TIMESTAMP AS received_at,
         NULL AS feed_file, NULL::INTEGER AS record_no, passenger_id AS stored_id FROM passenger
  UNION ALL
  SELECT rtrim(passenger_id, ' '), {", ".join(ATTRIBUTES)}, 1, received_at, feed_file, record_no, NULL FROM staged JOIN received USING (feed_file)),
known AS (
  SELECT pid, {_SQL_PLACE}, {_SQL_KNOWN} FROM given WHERE pid IS NOT NULL
  WINDOW so_far AS (PARTITION BY pid ORDER BY {_SQL_PLACE} ROWS UNBOUNDED PRECEDING)),
changes AS (
  SELECT *, row_number() OVER in_order = 1 OR {_SQL_NOW} IS DISTINCT FROM lag({_SQL_NOW}) OVER in_order AS changed FROM known
  WINDOW in_order AS (PARTITION BY pid ORDER BY {_SQL_PLACE})),
numbered AS (
  SELECT *, count(*) FILTER (changed) OVER (PARTITION BY pid ORDER BY {_SQL_PLACE} ROWS UNBOUNDED PRECEDING) AS version FROM changes),
counted AS (SELECT *, sum(source) OVER (PARTITION BY pid, version) AS records FROM numbered)
SELECT pid AS passenger_id, version::INTEGER AS version, {", ".join(ATTRIBUTES)}, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY pid ORDER BY version) AS valid_to, records::BIGINT AS records
FROM counted WHERE changed
"""


def flight_manifest(star: Star) -> DataFrame:
    """The passengers of each flight in language order, numbered from 1.

    Last names count first, then first names, then the id by code point. NULL
    names come before blank ones, these before all others. A passenger stands
    once on a flight, however many facts say so.
    """
    seats = star.flight.select("flight_info_id", id_key("passenger_id").alias("seat_id")).distinct()
    passengers = star.passenger.select("passenger_id", "last_name", "first_name")
    flights = star.flight_info.select("flight_info_id", "departure_date", "arrival_airport")
    listed = seats.join(passengers, F.col("seat_id") == id_key("passenger_id")).join(flights, "flight_info_id")
    names = [F.collate(name, LANGUAGE_ORDER) for name in ("last_name", "first_name")]
    position = F.row_number().over(Window.partitionBy("flight_info_id").orderBy(*names, "passenger_id"))
    return listed.select(
        "flight_info_id", "departure_date", "arrival_airport", position.alias("position"), "passenger_id", "last_name", "first_name"
    )
