"""Integrity and data-quality checks over the star tables and the feed.

Spark's parquet tables enforce neither primary nor foreign keys, so the
warehouse checks them as queries: violations are rows of a result, and an
empty result means the constraint holds. The other checks explain known
oddities of insert-only loading (namesake airports, case-variant ids,
repeated NULL-attribute flights, ignored attribute changes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.text import id_key, text_key
from starflow.operators.grouping import group_text
from starflow.plans.extract import STAGING_SQL
from starflow.sources.tables import Star


def primary_key_check(star: Star) -> DataFrame:
    """NULL keys and keys held by two or more rows, per star table."""
    keys = (
        ("PASSENGER", star.passenger, id_key("passenger_id")),
        ("AIRPORT", star.airport, F.col("airport_id").cast("string")),
        ("FLIGHT_INFO", star.flight_info, F.col("flight_info_id").cast("string")),
        ("FLIGHT", star.flight, F.col("id").cast("string")),
    )
    parts = [
        df.groupBy(key.alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
        .select(F.lit(name).alias("table_name"), "key_value", "occurrences")
        for name, df, key in keys
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PRIMARY_KEY_CHECK_SQL = "UNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {k} AS key_value, count(*)::BIGINT AS occurrences FROM {src}
GROUP BY 2 HAVING {k} IS NULL OR count(*) > 1
"""
    for t, src, k in (
        ("PASSENGER", "passenger", "rtrim(passenger_id, ' ')"),
        ("AIRPORT", "airport", "CAST(airport_id AS VARCHAR)"),
        ("FLIGHT_INFO", "flight_info", "CAST(flight_info_id AS VARCHAR)"),
        ("FLIGHT", "flight", "CAST(id AS VARCHAR)"),
    )
)


def foreign_key_check(star: Star) -> DataFrame:
    """Fact rows whose non-NULL key points at no dimension row."""
    checks = (
        ("passenger_id", id_key("passenger_id"), star.passenger.select(id_key("passenger_id").alias("v"))),
        ("airport_id", F.col("airport_id"), star.airport.select(F.col("airport_id").alias("v"))),
        ("flight_info_id", F.col("flight_info_id"), star.flight_info.select(F.col("flight_info_id").alias("v"))),
    )
    parts = []
    for name, key, dim in checks:
        facts = star.flight.select("id", key.alias("v")).where(F.col("v").isNotNull())
        missing = facts.join(dim.where("v IS NOT NULL").distinct(), "v", "left_anti")
        parts.append(missing.select("id", F.lit(name).alias("column_name"), F.col("v").cast("string").alias("missing_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FOREIGN_KEY_CHECK_SQL = """
SELECT id, 'passenger_id' AS column_name, rtrim(passenger_id, ' ') AS missing_value FROM flight f
WHERE passenger_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM passenger p WHERE rtrim(p.passenger_id, ' ') = rtrim(f.passenger_id, ' '))
UNION ALL SELECT id, 'airport_id', CAST(airport_id AS VARCHAR) FROM flight f
WHERE airport_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airport a WHERE a.airport_id = f.airport_id)
UNION ALL SELECT id, 'flight_info_id', CAST(flight_info_id AS VARCHAR) FROM flight f
WHERE flight_info_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM flight_info fi WHERE fi.flight_info_id = f.flight_info_id)
"""


def duplicate_fact_triples(flight: DataFrame) -> DataFrame:
    """Key triples held by two or more fact rows."""
    return (
        flight.groupBy(id_key("passenger_id").alias("passenger_id"), "airport_id", "flight_info_id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("id").alias("first_id"))
        .where("occurrences >= 2")
    )


DUPLICATE_FACT_TRIPLES_SQL = """
SELECT rtrim(passenger_id, ' ') AS passenger_id, airport_id, flight_info_id,
       count(*)::BIGINT AS occurrences, min(id) AS first_id
FROM flight GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def airport_namesakes(star: Star) -> DataFrame:
    """Airport names held by two or more airport rows, with their facts."""
    per_airport = star.flight.groupBy("airport_id").agg(F.count(F.lit(1)).alias("facts"))
    airports = star.airport.join(per_airport, "airport_id", "left").select(
        "name", "country_name", F.coalesce("facts", F.lit(0)).alias("facts")
    )
    return (
        airports.groupBy(text_key("name").alias("k"))
        .agg(
            F.min("name").alias("name"),
            F.count(F.lit(1)).alias("airports"),
            F.count_distinct(text_key("country_name")).alias("countries"),
            F.sum("facts").alias("facts"),
        )
        .where("airports >= 2")
        .select("name", "airports", "countries", "facts")
    )


AIRPORT_NAMESAKES_SQL = """
WITH per_airport AS (SELECT airport_id, count(*) AS facts FROM flight GROUP BY 1)
SELECT min(a.name) AS name, count(*)::BIGINT AS airports,
       count(DISTINCT lower(rtrim(a.country_name, ' ')))::BIGINT AS countries,
       coalesce(sum(p.facts), 0)::BIGINT AS facts
FROM airport a LEFT JOIN per_airport p ON a.airport_id = p.airport_id
GROUP BY lower(rtrim(a.name, ' '))
HAVING count(*) >= 2
"""


def case_variant_passenger_ids(star: Star) -> DataFrame:
    """Passenger rows whose id equals another stored id when case is ignored."""
    ids = star.passenger.select("passenger_id", text_key("passenger_id").alias("id_key"))
    shared = ids.groupBy("id_key").agg(F.count(F.lit(1)).alias("variants")).where("variants >= 2")
    facts = star.flight.groupBy(id_key("passenger_id").alias("pid")).agg(F.count(F.lit(1)).alias("facts"))
    return (
        ids.join(shared, "id_key")
        .join(facts, id_key(ids["passenger_id"]) == facts["pid"], "left")
        .select("passenger_id", "id_key", "variants", F.coalesce("facts", F.lit(0)).alias("facts"))
    )


CASE_VARIANT_PASSENGER_IDS_SQL = """
WITH k AS (SELECT passenger_id, lower(rtrim(passenger_id, ' ')) AS id_key FROM passenger),
v AS (SELECT id_key, count(*) AS variants FROM k GROUP BY 1 HAVING count(*) >= 2),
f AS (SELECT rtrim(passenger_id, ' ') AS pid, count(*) AS facts FROM flight GROUP BY 1)
SELECT k.passenger_id, k.id_key, v.variants::BIGINT AS variants, coalesce(f.facts, 0)::BIGINT AS facts
FROM k JOIN v USING (id_key) LEFT JOIN f ON f.pid = rtrim(k.passenger_id, ' ')
"""


_PASSENGER_ATTRIBUTES = ("first_name", "last_name", "gender", "age", "nationality")


def changed_passenger_attributes(staging: DataFrame, passenger: DataFrame) -> DataFrame:
    """Feed values that disagree with the stored attributes of known passengers."""
    stored = passenger.select(
        id_key("passenger_id").alias("pid"), *[F.col(c).alias(f"s_{c}") for c in _PASSENGER_ATTRIBUTES]
    )
    feed = staging.select(id_key("passenger_id").alias("pid"), *_PASSENGER_ATTRIBUTES).where("pid IS NOT NULL")
    # Reduce the feed to distinct values per passenger before the join.
    counted = feed.groupBy("pid", *_PASSENGER_ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    joined = counted.join(stored, "pid")
    pairs = []
    for c in _PASSENGER_ATTRIBUTES:
        if c == "age":
            fv, sv = F.col(c).cast("string"), F.col(f"s_{c}").cast("string")
            differs = ~F.col(c).eqNullSafe(F.col(f"s_{c}"))
        else:
            fv, sv = F.col(c), F.col(f"s_{c}")
            differs = ~text_key(F.col(c)).eqNullSafe(text_key(F.col(f"s_{c}")))
        pairs.append(
            F.when(
                differs,
                F.struct(F.lit(c).alias("column_name"), sv.alias("stored_value"), fv.alias("feed_value")),
            )
        )
    found = joined.select("pid", "n", F.explode(F.filter(F.array(*pairs), lambda p: p.isNotNull())).alias("d"))
    rows = found.select(
        F.col("pid").alias("passenger_id"), "d.column_name", "d.stored_value", "d.feed_value", F.col("n").alias("records")
    )
    return group_text(rows, ["feed_value"], exact_cols=["passenger_id", "column_name", "stored_value"], sums=["records"]).select(
        "passenger_id", "column_name", "stored_value", "feed_value", "records"
    )


CHANGED_PASSENGER_ATTRIBUTES_SQL = f"""
WITH s AS ({STAGING_SQL}),
j AS (SELECT rtrim(s.passenger_id, ' ') AS pid, s.first_name, s.last_name, s.gender, s.age, s.nationality,
             p.first_name AS sf, p.last_name AS sl, p.gender AS sg, p.age AS sa, p.nationality AS sn
      FROM s JOIN passenger p ON rtrim(p.passenger_id, ' ') = rtrim(s.passenger_id, ' ')
      WHERE s.passenger_id IS NOT NULL),
d AS (
  SELECT pid, 'first_name' AS column_name, sf AS stored_value, first_name AS feed_value FROM j
  WHERE lower(rtrim(first_name, ' ')) IS DISTINCT FROM lower(rtrim(sf, ' '))
  UNION ALL SELECT pid, 'last_name', sl, last_name FROM j
  WHERE lower(rtrim(last_name, ' ')) IS DISTINCT FROM lower(rtrim(sl, ' '))
  UNION ALL SELECT pid, 'gender', sg, gender FROM j
  WHERE lower(rtrim(gender, ' ')) IS DISTINCT FROM lower(rtrim(sg, ' '))
  UNION ALL SELECT pid, 'age', CAST(sa AS VARCHAR), CAST(age AS VARCHAR) FROM j WHERE age IS DISTINCT FROM sa
  UNION ALL SELECT pid, 'nationality', sn, nationality FROM j
  WHERE lower(rtrim(nationality, ' ')) IS DISTINCT FROM lower(rtrim(sn, ' '))
)
SELECT pid AS passenger_id, column_name, stored_value, min(feed_value) AS feed_value, count(*)::BIGINT AS records
FROM d GROUP BY pid, column_name, stored_value, lower(rtrim(feed_value, ' '))
"""


def flight_info_null_duplicates(flight_info: DataFrame) -> DataFrame:
    """Flight rows repeated by later loads because a NULL attribute never matches."""
    has_null = F.col("departure_date").isNull() | F.col("arrival_airport").isNull() | F.col("status").isNull()
    groups = group_text(
        flight_info.where(has_null),
        ["pilot_name", "arrival_airport", "status"],
        exact_cols=["departure_date"],
        counts=[("copies", F.lit(True))],
        mins=["flight_info_id"],
    )
    return groups.where("copies >= 2").select(
        "pilot_name", "departure_date", "arrival_airport", "status", "copies", F.col("flight_info_id").alias("first_id")
    )


FLIGHT_INFO_NULL_DUPLICATES_SQL = """
SELECT min(pilot_name) AS pilot_name, departure_date, min(arrival_airport) AS arrival_airport,
       min(status) AS status, count(*)::BIGINT AS copies, min(flight_info_id) AS first_id
FROM flight_info
GROUP BY lower(rtrim(pilot_name, ' ')), departure_date, lower(rtrim(arrival_airport, ' ')), lower(rtrim(status, ' '))
HAVING count(*) >= 2 AND (departure_date IS NULL OR min(arrival_airport) IS NULL OR min(status) IS NULL)
"""


def unused_dimension_rows(star: Star) -> DataFrame:
    """Per dimension table, its rows and how many no fact refers to."""
    dims = (
        ("PASSENGER", star.passenger.select(id_key("passenger_id").alias("v")), star.flight.select(id_key("passenger_id").alias("v"))),
        ("AIRPORT", star.airport.select(F.col("airport_id").alias("v")), star.flight.select(F.col("airport_id").alias("v"))),
        (
            "FLIGHT_INFO",
            star.flight_info.select(F.col("flight_info_id").alias("v")),
            star.flight.select(F.col("flight_info_id").alias("v")),
        ),
    )
    parts = []
    for name, dim, used in dims:
        marked = dim.join(used.where("v IS NOT NULL").distinct().withColumn("used", F.lit(True)), "v", "left")
        parts.append(
            marked.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col("used").isNull()).alias("unused"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


UNUSED_DIMENSION_ROWS_SQL = """
SELECT 'PASSENGER' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM flight f WHERE rtrim(f.passenger_id, ' ') = rtrim(p.passenger_id, ' ')))::BIGINT AS unused
FROM passenger p
UNION ALL SELECT 'AIRPORT', count(*)::BIGINT,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM flight f WHERE f.airport_id = a.airport_id))::BIGINT
FROM airport a
UNION ALL SELECT 'FLIGHT_INFO', count(*)::BIGINT,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM flight f WHERE f.flight_info_id = fi.flight_info_id))::BIGINT
FROM flight_info fi
"""
