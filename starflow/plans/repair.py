"""Repair of what retried loads leave in the star: repeated flights, broken and repeated facts.

Flights with a NULL attribute are inserted again by every load, and a load that
was stopped and started over can store a fact twice or one without its flight.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.text import id_key, text_key
from starflow.session import materialize
from starflow.sources.tables import Star


@dataclass(frozen=True)
class Repair:
    """The repaired tables, and the facts left out with the reason."""

    flight_info: DataFrame
    flight: DataFrame
    removed: DataFrame


def repair_star(star: Star) -> Repair:
    """Merge equal flights, drop facts without a dimension row, keep one of equal facts.

    Flights are equal when pilot, date, arrival and status are, ignoring case
    and trailing blanks, NULL being equal to NULL; the smallest key stays and
    takes over the others' facts. A removed fact's ``reason`` names its first
    missing dimension (``no_passenger``, ``no_airport``, ``no_flight_info``) or is
    ``repeated``. Repairing again changes nothing.
    """
    flights = star.flight_info
    same = [text_key("pilot_name"), F.col("departure_date"), text_key("arrival_airport"), text_key("status")]
    first = flights.groupBy(*[key.alias(f"key_{n}") for n, key in enumerate(same)]).agg(
        F.min("flight_info_id").alias("kept_id"), F.count(F.lit(1)).alias("copies")
    )
    repeated = materialize(first.where("copies > 1"))
    equal = reduce(and_, [key.eqNullSafe(F.col(f"key_{n}")) for n, key in enumerate(same)])
    moved = materialize(flights.join(repeated, equal & (F.col("flight_info_id") != F.col("kept_id"))).select("flight_info_id", "kept_id"))
    facts = star.flight.join(moved, "flight_info_id", "left").select(
        "id", id_key("passenger_id").alias("passenger_id"), "airport_id", F.coalesce("kept_id", "flight_info_id").alias("flight_info_id")
    )
    for name, key in (("passenger", id_key("passenger_id")), ("airport", F.col("airport_id")), ("flight_info", F.col("flight_info_id"))):
        rows = star.table(name).select(key.alias(f"{name}_key"), F.lit(True).alias(f"has_{name}")).distinct()
        facts = facts.join(rows, key == F.col(f"{name}_key"), "left")
    missing = [F.when(F.col(f"has_{name}").isNull(), F.lit(f"no_{name}")) for name in ("passenger", "airport", "flight_info")]
    judged = materialize(facts.select("id", "passenger_id", "airport_id", "flight_info_id", F.coalesce(*missing).alias("reason")))
    triple = ["passenger_id", "airport_id", "flight_info_id"]
    whole = judged.where("reason IS NULL").drop("reason")
    kept = materialize(whole.groupBy(*triple).agg(F.min("id").alias("id")).select("id", *triple))
    further = whole.join(kept, "id", "left_anti").withColumn("reason", F.lit("repeated"))
    return Repair(
        flights.join(moved, "flight_info_id", "left_anti"),
        kept,
        judged.where("reason IS NOT NULL").unionByName(further),
    )


REPAIR_STAR_SQL = """
WITH same AS (
  SELECT flight_info_id, min(flight_info_id) OVER (PARTITION BY lower(rtrim(pilot_name, ' ')), departure_date,
         lower(rtrim(arrival_airport, ' ')), lower(rtrim(status, ' '))) AS kept_id FROM flight_info)
SELECT min(f.id) AS id, rtrim(f.passenger_id, ' ') AS passenger_id, f.airport_id, kept_id AS flight_info_id
FROM flight f JOIN same USING (flight_info_id)
WHERE rtrim(f.passenger_id, ' ') IN (SELECT rtrim(passenger_id, ' ') FROM passenger)
  AND f.airport_id IN (SELECT airport_id FROM airport)
GROUP BY ALL
"""
