"""What a load would insert, for one staging batch against the given tables.

These previews take all staged rows as a single batch (no file order) and show
the candidate rows of each merge step before anything is written: new
passengers with conflicting versions flagged, new airports with their
namesakes, new flights, the fact triples they resolve to, and the keys new
flights would get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.text import id_key, text_key
from starflow.operators.grouping import text_groups
from starflow.operators.keys import max_key, number_rows
from starflow.plans.extract import STAGING_SQL
from starflow.session import materialize
from starflow.sources.tables import Star

FLIGHT_KEYS = ("k_pilot_name", "departure_date", "k_arrival_airport", "k_status")


def _flight_keys() -> list:
    """Match keys of a flight row: text by match key, the date as is."""
    return [
        text_key("pilot_name").alias("k_pilot_name"),
        F.col("departure_date"),
        text_key("arrival_airport").alias("k_arrival_airport"),
        text_key("status").alias("k_status"),
    ]


def merge_passenger(staging: DataFrame, passenger: DataFrame) -> DataFrame:
    """Distinct staged passengers with an id not stored yet, and their versions."""
    stored = passenger.select(id_key("passenger_id").alias("pid")).where("pid IS NOT NULL").distinct()
    rows = (
        staging.where(F.col("passenger_id").isNotNull())
        .select(id_key("passenger_id").alias("pid"), "first_name", "last_name", "gender", "age", "nationality")
        .join(stored, "pid", "left_anti")
    )
    groups = text_groups(rows, ["first_name", "last_name", "gender", "nationality"], ["pid", "age"])
    return groups.select(
        F.col("pid").alias("passenger_id"),
        "first_name",
        "last_name",
        "gender",
        "age",
        "nationality",
        F.count(F.lit(1)).over(Window.partitionBy("pid")).alias("versions"),
    )


MERGE_PASSENGER_SQL = f"""
WITH s AS ({STAGING_SQL}),
n AS (SELECT * FROM s WHERE passenger_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM passenger p WHERE rtrim(p.passenger_id, ' ') = rtrim(s.passenger_id, ' '))),
g AS (SELECT rtrim(passenger_id, ' ') AS passenger_id, min(first_name) AS first_name, min(last_name) AS last_name,
             min(gender) AS gender, age, min(nationality) AS nationality
      FROM n GROUP BY rtrim(passenger_id, ' '), lower(rtrim(first_name, ' ')), lower(rtrim(last_name, ' ')),
               lower(rtrim(gender, ' ')), age, lower(rtrim(nationality, ' ')))
SELECT *, count(*) OVER (PARTITION BY passenger_id)::BIGINT AS versions FROM g
"""


def merge_airport(staging: DataFrame, airport: DataFrame) -> DataFrame:
    """Distinct staged airports whose name is not stored yet, with namesake counts."""
    cols = ["name", "country_code", "country_name", "airport_continent", "continents"]
    stored = airport.select(text_key("name").alias("__key_0")).where("__key_0 IS NOT NULL").distinct()
    groups = text_groups(staging.where(F.col("name").isNotNull()), cols).join(stored, "__key_0", "left_anti")
    return groups.select(*cols, F.count(F.lit(1)).over(Window.partitionBy("__key_0")).alias("namesakes"))


MERGE_AIRPORT_SQL = f"""
WITH s AS ({STAGING_SQL}),
g AS (SELECT lower(rtrim(name, ' ')) AS k, min(name) AS name, min(country_code) AS country_code,
             min(country_name) AS country_name, min(airport_continent) AS airport_continent,
             min(continents) AS continents
      FROM s WHERE name IS NOT NULL
      GROUP BY lower(rtrim(name, ' ')), lower(rtrim(country_code, ' ')), lower(rtrim(country_name, ' ')),
               lower(rtrim(airport_continent, ' ')), lower(rtrim(continents, ' '))),
n AS (SELECT * FROM g WHERE NOT EXISTS (SELECT 1 FROM airport a WHERE lower(rtrim(a.name, ' ')) = g.k))
SELECT name, country_code, country_name, airport_continent, continents,
       count(*) OVER (PARTITION BY k)::BIGINT AS namesakes
FROM n
"""


def _staged_flights(staging: DataFrame) -> DataFrame:
    """Distinct staged flights (text by match key) with display spellings and keys."""
    groups = text_groups(
        staging.where(F.col("pilot_name").isNotNull()), ["pilot_name", "arrival_airport", "status"], ["departure_date"]
    )
    return groups.select(
        "pilot_name",
        "departure_date",
        "arrival_airport",
        "status",
        F.col("__key_0").alias("k_pilot_name"),
        F.col("__key_1").alias("k_arrival_airport"),
        F.col("__key_2").alias("k_status"),
    )


def _new_flights(staging: DataFrame, flight_info: DataFrame) -> DataFrame:
    stored = flight_info.select(*_flight_keys()).dropna().distinct()
    return _staged_flights(staging).join(stored, list(FLIGHT_KEYS), "left_anti")


def merge_flight_info(staging: DataFrame, flight_info: DataFrame) -> DataFrame:
    """Distinct staged flights equal to no stored row on all four attributes."""
    return _new_flights(staging, flight_info).select(
        "pilot_name",
        "departure_date",
        "arrival_airport",
        "status",
        (F.col("departure_date").isNull() | F.col("arrival_airport").isNull() | F.col("status").isNull()).alias(
            "has_null"
        ),
    )


_SQL_NEW_FLIGHTS = f"""
s AS ({STAGING_SQL}),
g AS (SELECT min(pilot_name) AS pilot_name, departure_date, min(arrival_airport) AS arrival_airport,
             min(status) AS status, lower(rtrim(pilot_name, ' ')) AS kp, lower(rtrim(arrival_airport, ' ')) AS ka,
             lower(rtrim(status, ' ')) AS ks
      FROM s WHERE pilot_name IS NOT NULL
      GROUP BY lower(rtrim(pilot_name, ' ')), departure_date, lower(rtrim(arrival_airport, ' ')),
               lower(rtrim(status, ' '))),
nf AS (SELECT * FROM g WHERE NOT EXISTS (
        SELECT 1 FROM flight_info fi WHERE lower(rtrim(fi.pilot_name, ' ')) = g.kp
          AND fi.departure_date = g.departure_date AND lower(rtrim(fi.arrival_airport, ' ')) = g.ka
          AND lower(rtrim(fi.status, ' ')) = g.ks))
"""

MERGE_FLIGHT_INFO_SQL = f"""
WITH {_SQL_NEW_FLIGHTS}
SELECT pilot_name, departure_date, arrival_airport, status,
       (departure_date IS NULL OR arrival_airport IS NULL OR status IS NULL) AS has_null
FROM nf
"""


def surrogate_keys(staging: DataFrame, flight_info: DataFrame) -> DataFrame:
    """New flight rows numbered from the current maximum key plus one."""
    new = _new_flights(staging, flight_info)
    numbered = number_rows(new, list(FLIGHT_KEYS), "flight_info_id", max_key(flight_info, "flight_info_id"))
    return numbered.select("pilot_name", "departure_date", "arrival_airport", "status", "flight_info_id")


def merge_flight_fact(staging: DataFrame, star: Star) -> DataFrame:
    """Fact triples a load would insert, resolved against stored and new dimension rows.

    A trip from an airport name that several airports share gives one row each.
    """
    trips = (
        staging.where(F.col("passenger_id").isNotNull())
        .select(id_key("passenger_id").alias("pid"), text_key("name").alias("k_name"), *_flight_keys())
        .dropna()
        .repartition(*FLIGHT_KEYS)  # equal trips meet here too, and then their flights
        .distinct()
    )
    # Written first, so that Spark knows how few they are and need not shuffle the trips by airport.
    new_airports = materialize(
        merge_airport(staging, star.airport).select(F.lit(None).cast("bigint").alias("airport_id"), "name", "country_name")
    )
    airports = (
        star.airport.select("airport_id", "name", "country_name")
        .unionByName(new_airports)
        .withColumn("k_name", text_key("name"))
        .where("k_name IS NOT NULL")
    )
    flights = (
        star.flight_info.select("flight_info_id", "pilot_name", "departure_date", "arrival_airport", "status")
        .unionByName(
            merge_flight_info(staging, star.flight_info).select(
                F.lit(None).cast("bigint").alias("flight_info_id"),
                "pilot_name",
                "departure_date",
                "arrival_airport",
                "status",
            )
        )
        .select("*", *_flight_keys())
        .dropna(subset=list(FLIGHT_KEYS))
    )
    resolved = (
        trips.join(airports, "k_name")
        .join(flights, list(FLIGHT_KEYS))
        .select(
            F.col("pid").alias("passenger_id"),
            "airport_id",
            "name",
            "country_name",
            "flight_info_id",
            "pilot_name",
            "departure_date",
            "arrival_airport",
            "status",
        )
    )
    stored = star.flight.select(id_key("passenger_id").alias("passenger_id"), "airport_id", "flight_info_id")
    return resolved.join(stored, ["passenger_id", "airport_id", "flight_info_id"], "left_anti").select(
        "passenger_id",
        "airport_id",
        "name",
        "country_name",
        "flight_info_id",
        "pilot_name",
        "departure_date",
        "arrival_airport",
        "status",
    )


MERGE_FLIGHT_FACT_SQL = f"""
WITH {_SQL_NEW_FLIGHTS},
ga AS (SELECT lower(rtrim(name, ' ')) AS k, min(name) AS name, min(country_name) AS country_name
       FROM s WHERE name IS NOT NULL
       GROUP BY lower(rtrim(name, ' ')), lower(rtrim(country_code, ' ')), lower(rtrim(country_name, ' ')),
                lower(rtrim(airport_continent, ' ')), lower(rtrim(continents, ' '))),
na AS (SELECT * FROM ga WHERE NOT EXISTS (SELECT 1 FROM airport a WHERE lower(rtrim(a.name, ' ')) = ga.k)),
da AS (SELECT airport_id, name, country_name, lower(rtrim(name, ' ')) AS k FROM airport
       UNION ALL SELECT NULL, name, country_name, k FROM na),
df AS (SELECT flight_info_id, pilot_name, departure_date, arrival_airport, status,
              lower(rtrim(pilot_name, ' ')) AS kp, lower(rtrim(arrival_airport, ' ')) AS ka,
              lower(rtrim(status, ' ')) AS ks FROM flight_info
       UNION ALL SELECT NULL, pilot_name, departure_date, arrival_airport, status, kp, ka, ks FROM nf),
t AS (SELECT DISTINCT rtrim(passenger_id, ' ') AS passenger_id, lower(rtrim(name, ' ')) AS k,
             lower(rtrim(pilot_name, ' ')) AS kp, departure_date, lower(rtrim(arrival_airport, ' ')) AS ka,
             lower(rtrim(status, ' ')) AS ks
      FROM s WHERE passenger_id IS NOT NULL),
r AS (SELECT t.passenger_id, da.airport_id, da.name, da.country_name,
             df.flight_info_id, df.pilot_name, df.departure_date, df.arrival_airport, df.status
      FROM t JOIN da ON t.k = da.k
      JOIN df ON t.kp = df.kp AND t.departure_date = df.departure_date AND t.ka = df.ka AND t.ks = df.ks)
SELECT * FROM r WHERE NOT EXISTS (
  SELECT 1 FROM flight f WHERE rtrim(f.passenger_id, ' ') = r.passenger_id AND f.airport_id = r.airport_id
    AND f.flight_info_id = r.flight_info_id)
"""


def resolve_fact_keys(staging: DataFrame, star: Star) -> DataFrame:
    """Each staged record's airport and flight keys in the given dimensions."""
    known = star.passenger.select(id_key("passenger_id").alias("pid")).where("pid IS NOT NULL").distinct()
    records = (
        staging.select(
            "feed_file",
            "record_no",
            id_key("passenger_id").alias("pid"),
            text_key("name").alias("k_name"),
            *_flight_keys(),
        )
        .where(F.col("pid").isNotNull())
        .join(known, "pid", "left_semi")
    )
    airports = star.airport.select("airport_id", text_key("name").alias("k_name")).where("k_name IS NOT NULL")
    flights = star.flight_info.select("flight_info_id", *_flight_keys()).dropna(subset=list(FLIGHT_KEYS))
    return (
        records.join(airports, "k_name")
        .join(flights, list(FLIGHT_KEYS))
        .select("feed_file", "record_no", "airport_id", "flight_info_id")
    )


RESOLVE_FACT_KEYS_SQL = f"""
WITH s AS ({STAGING_SQL})
SELECT s.feed_file, s.record_no, a.airport_id, fi.flight_info_id
FROM s
JOIN airport a ON lower(rtrim(a.name, ' ')) = lower(rtrim(s.name, ' '))
JOIN flight_info fi ON lower(rtrim(fi.pilot_name, ' ')) = lower(rtrim(s.pilot_name, ' '))
  AND fi.departure_date = s.departure_date
  AND lower(rtrim(fi.arrival_airport, ' ')) = lower(rtrim(s.arrival_airport, ' '))
  AND lower(rtrim(fi.status, ' ')) = lower(rtrim(s.status, ' '))
WHERE s.passenger_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM passenger p WHERE rtrim(p.passenger_id, ' ') = rtrim(s.passenger_id, ' '))
"""
