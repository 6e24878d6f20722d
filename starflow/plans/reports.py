"""Count-based reports over the star schema.

The fact table has no measures, so every report counts fact (or dimension)
rows. Facts are first reduced to counts per dimension key and only then joined
to the dimension: the join then sees one row per key instead of one per fact,
and a hot key (one airport departs a tenth of all flights) is folded by the
map-side partial aggregate instead of landing in one join task.

Text groups follow the warehouse comparison (case and trailing blanks
ignored, binary-smallest spelling shown). Each report has a DuckDB SQL
statement of the same result beside it, used as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.text import id_key, text_key
from starflow.operators.grouping import group_text
from starflow.operators.ranking import percent, share_of_rows, top_k
from starflow.sources.tables import Star


# ---------------------------------------------------------------- fact reductions


def facts_per_airport(flight: DataFrame) -> DataFrame:
    """Fact rows (``n``) and facts with a passenger (``n_pid``) per airport_id."""
    return flight.groupBy("airport_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("passenger_id").alias("n_pid")
    )


def facts_per_flight_info(flight: DataFrame) -> DataFrame:
    """Fact rows (``n``) per flight_info_id."""
    return flight.groupBy("flight_info_id").agg(F.count(F.lit(1)).alias("n"))


def facts_per_passenger(flight: DataFrame) -> DataFrame:
    """Fact rows (``n``) per passenger match key ``pid``."""
    return flight.groupBy(id_key("passenger_id").alias("pid")).agg(F.count(F.lit(1)).alias("n"))


def passengers_by_key(passenger: DataFrame, *cols: str) -> DataFrame:
    """Passenger rows with their id match key ``pid``."""
    return passenger.select(id_key("passenger_id").alias("pid"), *cols)


# ---------------------------------------------------------------- the ten standard reports


def table_row_counts(star: Star) -> DataFrame:
    """Row count of each star table, labelled with its upper-case name."""
    parts = [
        star.table(name).select(
            F.lit(name.upper()).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name in ("passenger", "airport", "flight_info", "flight")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'PASSENGER' AS table_name, count(*)::BIGINT AS row_count FROM passenger
UNION ALL SELECT 'AIRPORT', count(*)::BIGINT FROM airport
UNION ALL SELECT 'FLIGHT_INFO', count(*)::BIGINT FROM flight_info
UNION ALL SELECT 'FLIGHT', count(*)::BIGINT FROM flight
"""


def gender_share(star: Star) -> DataFrame:
    """Percentage of passengers per gender, flown or not."""
    counts = group_text(star.passenger, ["gender"], counts=[("n", F.lit(True))])
    return counts.select("gender", share_of_rows(counts, "n", star.passenger).alias("pct"))


GENDER_SHARE_SQL = """
SELECT min(gender) AS gender,
       CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM passenger) AS pct
FROM passenger
GROUP BY lower(rtrim(gender, ' '))
"""


def nationality_month_pivot(star: Star, year: int = 2022) -> DataFrame:
    """Facts per nationality for each month of ``year``, as twelve columns.

    A nationality whose facts all fall outside the year gets a row of zeros.
    """
    monthly = (
        star.flight.select(id_key("passenger_id").alias("pid"), "flight_info_id")
        .join(star.flight_info.select("flight_info_id", "departure_date"), "flight_info_id")
        .groupBy(
            "pid",
            F.when(F.year("departure_date") == year, F.month("departure_date")).alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = monthly.join(passengers_by_key(star.passenger, "nationality"), "pid")
    cells = [F.when(F.col("month") == m, F.col("n")).otherwise(0).alias(f"m{m:02d}") for m in range(1, 13)]
    wide = joined.select("nationality", *cells)
    months = [f"m{m:02d}" for m in range(1, 13)]
    return group_text(wide, ["nationality"], sums=months).orderBy(F.col("nationality").asc_nulls_first())


NATIONALITY_MONTH_PIVOT_SQL = """
WITH facts AS (
  SELECT p.nationality, fi.departure_date AS d
  FROM flight f
  JOIN passenger p ON rtrim(f.passenger_id, ' ') = rtrim(p.passenger_id, ' ')
  JOIN flight_info fi ON f.flight_info_id = fi.flight_info_id
)
SELECT min(nationality) AS nationality,
""" + ",\n".join(
    f"  count(*) FILTER (WHERE year(d) = 2022 AND month(d) = {m})::BIGINT AS m{m:02d}" for m in range(1, 13)
) + """
FROM facts
GROUP BY lower(rtrim(nationality, ' '))
ORDER BY nationality NULLS FIRST
"""


def flights_by_country(star: Star) -> DataFrame:
    """Fact rows per airport country."""
    per_airport = facts_per_airport(star.flight).join(star.airport, "airport_id")
    grouped = group_text(per_airport.withColumnRenamed("n", "total_flights"), ["country_name"], sums=["total_flights"])
    return grouped


FLIGHTS_BY_COUNTRY_SQL = """
SELECT min(a.country_name) AS country_name, count(*)::BIGINT AS total_flights
FROM flight f JOIN airport a ON f.airport_id = a.airport_id
GROUP BY lower(rtrim(a.country_name, ' '))
"""


def top_airports(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` airport names with the most fact rows (namesakes together)."""
    per_airport = facts_per_airport(star.flight).join(star.airport, "airport_id")
    grouped = group_text(
        per_airport.select(F.col("name").alias("airport"), F.col("n_pid").alias("total_passengers")),
        ["airport"],
        sums=["total_passengers"],
    )
    return top_k(grouped, "total_passengers", ["airport"], k)


TOP_AIRPORTS_SQL = """
SELECT min(a.name) AS airport, count(f.passenger_id)::BIGINT AS total_passengers
FROM flight f JOIN airport a ON f.airport_id = a.airport_id
GROUP BY lower(rtrim(a.name, ' '))
ORDER BY total_passengers DESC, airport ASC NULLS FIRST
LIMIT 5
"""


def flights_by_status(star: Star) -> DataFrame:
    """Flight-info dimension rows per status (not facts)."""
    return group_text(star.flight_info, ["status"], counts=[("total_flights", F.lit(True))])


FLIGHTS_BY_STATUS_SQL = """
SELECT min(status) AS status, count(*)::BIGINT AS total_flights
FROM flight_info
GROUP BY lower(rtrim(status, ' '))
"""


def top_countries(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` airport countries with the most fact rows."""
    by_country = flights_by_country(star).select(
        F.col("country_name").alias("country"), F.col("total_flights").alias("total_visits")
    )
    return top_k(by_country, "total_visits", ["country"], k)


TOP_COUNTRIES_SQL = """
SELECT min(a.country_name) AS country, count(*)::BIGINT AS total_visits
FROM flight f JOIN airport a ON f.airport_id = a.airport_id
GROUP BY lower(rtrim(a.country_name, ' '))
ORDER BY total_visits DESC, country ASC NULLS FIRST
LIMIT 5
"""


def top_continents(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` airport continent codes with the most fact rows."""
    per_airport = facts_per_airport(star.flight).join(star.airport, "airport_id")
    grouped = group_text(
        per_airport.select(F.col("airport_continent").alias("continent"), F.col("n").alias("total_visits")),
        ["continent"],
        sums=["total_visits"],
    )
    return top_k(grouped, "total_visits", ["continent"], k)


TOP_CONTINENTS_SQL = """
SELECT min(a.airport_continent) AS continent, count(*)::BIGINT AS total_visits
FROM flight f JOIN airport a ON f.airport_id = a.airport_id
GROUP BY lower(rtrim(a.airport_continent, ' '))
ORDER BY total_visits DESC, continent ASC NULLS FIRST
LIMIT 5
"""


def top_gender_age(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` (gender, age) pairs with the most fact rows, over all pairs."""
    joined = facts_per_passenger(star.flight).join(passengers_by_key(star.passenger, "gender", "age"), "pid")
    grouped = group_text(
        joined.select("gender", "age", F.col("n").alias("total_passengers")),
        ["gender"],
        exact_cols=["age"],
        sums=["total_passengers"],
    )
    return top_k(grouped, "total_passengers", ["gender", "age"], k)


TOP_GENDER_AGE_SQL = """
SELECT min(p.gender) AS gender, p.age AS age, count(*)::BIGINT AS total_passengers
FROM passenger p JOIN flight f ON rtrim(p.passenger_id, ' ') = rtrim(f.passenger_id, ' ')
GROUP BY lower(rtrim(p.gender, ' ')), p.age
ORDER BY total_passengers DESC, gender ASC NULLS FIRST, age ASC NULLS FIRST
LIMIT 5
"""


def flights_by_month(star: Star) -> DataFrame:
    """Fact rows per ``MM-yyyy`` departure month over all years."""
    joined = facts_per_flight_info(star.flight).join(star.flight_info, "flight_info_id")
    return joined.groupBy(F.date_format("departure_date", "MM-yyyy").alias("month_year")).agg(
        F.sum("n").alias("total_flights")
    )


FLIGHTS_BY_MONTH_SQL = """
SELECT strftime(fi.departure_date, '%m-%Y') AS month_year, count(*)::BIGINT AS total_flights
FROM flight f JOIN flight_info fi ON f.flight_info_id = fi.flight_info_id
GROUP BY 1
"""


# ---------------------------------------------------------------- further reports


def flight_detail_view(star: Star) -> DataFrame:
    """One wide row per fact with its passenger's and flight's attributes."""
    facts = star.flight.select("id", "passenger_id", id_key("passenger_id").alias("pid"), "flight_info_id")
    people = passengers_by_key(star.passenger, "gender", "age", "nationality")
    flights = star.flight_info.select("flight_info_id", "pilot_name", "departure_date", "arrival_airport", "status")
    return (
        facts.join(people, "pid")
        .join(flights, "flight_info_id")
        .select(
            "id",
            "passenger_id",
            "gender",
            "age",
            "nationality",
            "pilot_name",
            "departure_date",
            "arrival_airport",
            "status",
            F.date_format("departure_date", "yyyy-MM").alias("departure_month"),
        )
    )


FLIGHT_DETAIL_VIEW_SQL = """
SELECT f.id, f.passenger_id, p.gender, p.age, p.nationality, fi.pilot_name, fi.departure_date,
       fi.arrival_airport, fi.status, strftime(fi.departure_date, '%Y-%m') AS departure_month
FROM flight f
JOIN passenger p ON rtrim(f.passenger_id, ' ') = rtrim(p.passenger_id, ' ')
JOIN flight_info fi ON f.flight_info_id = fi.flight_info_id
"""


def flight_airport_view(star: Star) -> DataFrame:
    """One row per fact with its departure airport's name, country and continent."""
    airports = star.airport.select("airport_id", "name", "country_name", "airport_continent")
    return star.flight.select("id", "airport_id").join(airports, "airport_id").select(
        "id", "airport_id", "name", "country_name", "airport_continent"
    )


FLIGHT_AIRPORT_VIEW_SQL = """
SELECT f.id, f.airport_id, a.name, a.country_name, a.airport_continent
FROM flight f JOIN airport a ON f.airport_id = a.airport_id
"""


def _nationality_months(star: Star) -> DataFrame:
    """(nationality, yyyy-MM month, n) fact counts, nationality spellings folded."""
    monthly = (
        star.flight.select(id_key("passenger_id").alias("pid"), "flight_info_id")
        .join(star.flight_info.select("flight_info_id", "departure_date"), "flight_info_id")
        .groupBy("pid", F.date_format("departure_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = monthly.join(passengers_by_key(star.passenger, "nationality"), "pid")
    return group_text(joined.select("nationality", "month", "n"), ["nationality"], exact_cols=["month"], sums=["n"])


def nationality_peak_month(star: Star) -> DataFrame:
    """Per nationality, the month with the most departures (earliest on ties)."""
    months = _nationality_months(star)
    best = F.min(F.when(F.col("month").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("month"))))
    # Months may show one nationality in different spellings, so its match key groups them.
    out = months.groupBy(text_key("nationality")).agg(
        F.min("nationality").alias("nationality"), best.alias("peak"), F.sum("n").alias("total_flights")
    )
    return out.select(
        "nationality",
        F.col("peak.month").alias("peak_month"),
        F.coalesce(-F.col("peak.neg"), F.lit(0)).cast("bigint").alias("peak_flights"),
        "total_flights",
    )


NATIONALITY_PEAK_MONTH_SQL = """
WITH facts AS (
  SELECT lower(rtrim(p.nationality, ' ')) AS k, p.nationality,
         strftime(fi.departure_date, '%Y-%m') AS month
  FROM flight f
  JOIN passenger p ON rtrim(f.passenger_id, ' ') = rtrim(p.passenger_id, ' ')
  JOIN flight_info fi ON f.flight_info_id = fi.flight_info_id
), per_month AS (
  SELECT k, month, count(*) AS n FROM facts WHERE month IS NOT NULL GROUP BY k, month
), ranked AS (
  SELECT k, month, n, row_number() OVER (PARTITION BY k ORDER BY n DESC, month ASC) AS r FROM per_month
), groups AS (
  SELECT k, min(nationality) AS nationality, count(*) AS total FROM facts GROUP BY k
)
SELECT g.nationality, r.month AS peak_month, coalesce(r.n, 0)::BIGINT AS peak_flights,
       g.total::BIGINT AS total_flights
FROM groups g LEFT JOIN ranked r ON g.k IS NOT DISTINCT FROM r.k AND r.r = 1
"""


def distinct_passengers_by_airport(star: Star) -> DataFrame:
    """Distinct passengers and fact rows per airport name group."""
    airports = star.airport.select("airport_id", "name", text_key("name").alias("name_key"))
    per_airport = facts_per_airport(star.flight).join(airports, "airport_id")
    rows = group_text(per_airport.select("name", F.col("n").alias("fact_rows")), ["name"], sums=["fact_rows"])
    people = (
        star.flight.select("airport_id", id_key("passenger_id").alias("pid")).where(F.col("pid").isNotNull()).join(airports.select("airport_id", "name_key"), "airport_id")
        .select("name_key", "pid")
        .distinct()
        .groupBy(F.col("name_key").alias("people_key"))
        .agg(F.count(F.lit(1)).alias("distinct_passengers"))
    )
    return (
        rows.join(people, text_key(rows["name"]).eqNullSafe(F.col("people_key")), "left")
        .select(
            F.col("name").alias("airport"),
            F.coalesce("distinct_passengers", F.lit(0)).alias("distinct_passengers"),
            "fact_rows",
        )
    )


DISTINCT_PASSENGERS_BY_AIRPORT_SQL = """
SELECT min(a.name) AS airport,
       count(DISTINCT rtrim(f.passenger_id, ' '))::BIGINT AS distinct_passengers,
       count(*)::BIGINT AS fact_rows
FROM flight f JOIN airport a ON f.airport_id = a.airport_id
GROUP BY lower(rtrim(a.name, ' '))
"""


def arrivals_by_code(star: Star) -> DataFrame:
    """Fact rows per arrival airport code."""
    joined = facts_per_flight_info(star.flight).join(star.flight_info, "flight_info_id")
    return group_text(
        joined.select("arrival_airport", F.col("n").alias("total_flights")), ["arrival_airport"], sums=["total_flights"]
    )


ARRIVALS_BY_CODE_SQL = """
SELECT min(fi.arrival_airport) AS arrival_airport, count(*)::BIGINT AS total_flights
FROM flight f JOIN flight_info fi ON f.flight_info_id = fi.flight_info_id
GROUP BY lower(rtrim(fi.arrival_airport, ' '))
"""


def _facts_by_country_and_flight(star: Star) -> DataFrame:
    """(country_name, flight_info_id, n): facts reduced through the airport dimension."""
    per_pair = star.flight.groupBy("airport_id", "flight_info_id").agg(F.count(F.lit(1)).alias("n"))
    with_country = per_pair.join(star.airport.select("airport_id", "country_name"), "airport_id")
    return with_country.groupBy("country_name", "flight_info_id").agg(F.sum("n").alias("n"))


def flights_by_country_month(star: Star) -> DataFrame:
    """Fact rows per airport country and ``yyyy-MM`` departure month."""
    joined = _facts_by_country_and_flight(star).join(
        star.flight_info.select("flight_info_id", "departure_date"), "flight_info_id"
    )
    rows = joined.select(
        "country_name", F.date_format("departure_date", "yyyy-MM").alias("month"), F.col("n").alias("total_flights")
    )
    return group_text(rows, ["country_name"], exact_cols=["month"], sums=["total_flights"])


FLIGHTS_BY_COUNTRY_MONTH_SQL = """
SELECT min(a.country_name) AS country_name, strftime(fi.departure_date, '%Y-%m') AS month,
       count(*)::BIGINT AS total_flights
FROM flight f
JOIN airport a ON f.airport_id = a.airport_id
JOIN flight_info fi ON f.flight_info_id = fi.flight_info_id
GROUP BY lower(rtrim(a.country_name, ' ')), strftime(fi.departure_date, '%Y-%m')
"""


def status_share_by_month(star: Star) -> DataFrame:
    """Per departure month, each status's share of that month's facts."""
    joined = facts_per_flight_info(star.flight).join(star.flight_info, "flight_info_id")
    rows = joined.where(F.col("departure_date").isNotNull()).select(
        F.date_format("departure_date", "yyyy-MM").alias("month"), "status", F.col("n").alias("flights")
    )
    grouped = group_text(rows, ["status"], exact_cols=["month"], sums=["flights"])
    month_total = F.sum("flights").over(Window.partitionBy("month"))
    return grouped.select("month", "status", "flights", percent(F.col("flights"), month_total).alias("pct"))


STATUS_SHARE_BY_MONTH_SQL = """
WITH g AS (
  SELECT strftime(fi.departure_date, '%Y-%m') AS month, min(fi.status) AS status, count(*) AS flights
  FROM flight f JOIN flight_info fi ON f.flight_info_id = fi.flight_info_id
  WHERE fi.departure_date IS NOT NULL
  GROUP BY 1, lower(rtrim(fi.status, ' '))
)
SELECT month, status, flights::BIGINT AS flights,
       CAST(flights AS DOUBLE) * 100.0 / sum(flights) OVER (PARTITION BY month) AS pct
FROM g
"""


def pilot_flight_counts(star: Star) -> DataFrame:
    """Per pilot: facts, distinct flights, distinct passengers and date span."""
    per_fi = facts_per_flight_info(star.flight).join(star.flight_info, "flight_info_id")
    by_spelling = per_fi.groupBy("pilot_name").agg(
        F.sum("n").alias("fact_rows"),
        F.count(F.lit(1)).alias("flights"),
        F.min("departure_date").alias("first_departure"),
        F.max("departure_date").alias("last_departure"),
    )
    per_pilot = by_spelling.groupBy(text_key("pilot_name").alias("pilot_key")).agg(
        F.min("pilot_name").alias("pilot_name"),
        F.sum("fact_rows").alias("fact_rows"),
        F.sum("flights").alias("flights"),
        F.min("first_departure").alias("first_departure"),
        F.max("last_departure").alias("last_departure"),
    )
    people = (
        star.flight.select("flight_info_id", id_key("passenger_id").alias("pid"))
        .where(F.col("pid").isNotNull())
        .join(star.flight_info.select("flight_info_id", text_key("pilot_name").alias("pilot_key")), "flight_info_id")
        .select("pilot_key", "pid")
        .distinct()
        .groupBy(F.col("pilot_key").alias("people_key"))
        .agg(F.count(F.lit(1)).alias("passengers"))
    )
    return per_pilot.join(people, F.col("pilot_key").eqNullSafe(F.col("people_key")), "left").select(
        "pilot_name",
        "fact_rows",
        "flights",
        F.coalesce("passengers", F.lit(0)).alias("passengers"),
        "first_departure",
        "last_departure",
    )


PILOT_FLIGHT_COUNTS_SQL = """
SELECT min(fi.pilot_name) AS pilot_name, count(*)::BIGINT AS fact_rows,
       count(DISTINCT f.flight_info_id)::BIGINT AS flights,
       count(DISTINCT rtrim(f.passenger_id, ' '))::BIGINT AS passengers,
       min(fi.departure_date) AS first_departure, max(fi.departure_date) AS last_departure
FROM flight f JOIN flight_info fi ON f.flight_info_id = fi.flight_info_id
GROUP BY lower(rtrim(fi.pilot_name, ' '))
"""


def frequent_flyers(star: Star, k: int = 100) -> DataFrame:
    """The ``k`` passengers with the most facts and how many countries they left from."""
    per_pair = star.flight.groupBy(id_key("passenger_id").alias("pid"), "airport_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    with_country = per_pair.join(star.airport.select("airport_id", text_key("country_name").alias("country_key")), "airport_id")
    per_pid = with_country.groupBy("pid").agg(
        F.sum("n").alias("trips"), F.count_distinct("country_key").alias("countries")
    )
    people = passengers_by_key(star.passenger, "passenger_id", "first_name", "last_name", "nationality")
    joined = per_pid.join(people, "pid").select(
        "passenger_id", "first_name", "last_name", "nationality", "trips", "countries"
    )
    return top_k(joined, "trips", ["passenger_id"], k)


FREQUENT_FLYERS_SQL = """
SELECT p.passenger_id, p.first_name, p.last_name, p.nationality, count(*)::BIGINT AS trips,
       count(DISTINCT lower(rtrim(a.country_name, ' ')))::BIGINT AS countries
FROM flight f
JOIN passenger p ON rtrim(f.passenger_id, ' ') = rtrim(p.passenger_id, ' ')
JOIN airport a ON f.airport_id = a.airport_id
GROUP BY p.passenger_id, p.first_name, p.last_name, p.nationality
ORDER BY trips DESC, passenger_id ASC NULLS FIRST
LIMIT 100
"""


def age_band_by_continent(star: Star) -> DataFrame:
    """Fact rows per departure continent and ten-year age band."""
    per_pair = star.flight.groupBy(id_key("passenger_id").alias("pid"), "airport_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    with_age = per_pair.join(passengers_by_key(star.passenger, "age"), "pid")
    with_band = with_age.groupBy(
        "airport_id", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")
    ).agg(F.sum("n").alias("flights"))
    joined = with_band.join(star.airport.select("airport_id", "airport_continent"), "airport_id")
    return group_text(
        joined.select(F.col("airport_continent").alias("continent"), "age_band", "flights"),
        ["continent"],
        exact_cols=["age_band"],
        sums=["flights"],
    )


AGE_BAND_BY_CONTINENT_SQL = """
SELECT min(a.airport_continent) AS continent, (floor(p.age / 10) * 10)::INTEGER AS age_band,
       count(*)::BIGINT AS flights
FROM flight f
JOIN passenger p ON rtrim(f.passenger_id, ' ') = rtrim(p.passenger_id, ' ')
JOIN airport a ON f.airport_id = a.airport_id
GROUP BY lower(rtrim(a.airport_continent, ' ')), (floor(p.age / 10) * 10)::INTEGER
"""


def top_routes(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (departure country, arrival code) pairs."""
    joined = _facts_by_country_and_flight(star).join(
        star.flight_info.select("flight_info_id", "arrival_airport"), "flight_info_id"
    )
    grouped = group_text(
        joined.select("country_name", "arrival_airport", F.col("n").alias("total_flights")),
        ["country_name", "arrival_airport"],
        sums=["total_flights"],
    )
    return top_k(grouped, "total_flights", ["country_name", "arrival_airport"], k)


TOP_ROUTES_SQL = """
SELECT min(a.country_name) AS country_name, min(fi.arrival_airport) AS arrival_airport,
       count(*)::BIGINT AS total_flights
FROM flight f
JOIN airport a ON f.airport_id = a.airport_id
JOIN flight_info fi ON f.flight_info_id = fi.flight_info_id
GROUP BY lower(rtrim(a.country_name, ' ')), lower(rtrim(fi.arrival_airport, ' '))
ORDER BY total_flights DESC, country_name ASC NULLS FIRST, arrival_airport ASC NULLS FIRST
LIMIT 10
"""


def flights_by_day(star: Star) -> DataFrame:
    """Daily fact rows and distinct flights by departure date."""
    joined = facts_per_flight_info(star.flight).join(star.flight_info, "flight_info_id")
    return joined.groupBy("departure_date").agg(
        F.sum("n").alias("total_flights"), F.count(F.lit(1)).alias("flights")
    )


FLIGHTS_BY_DAY_SQL = """
SELECT fi.departure_date, count(*)::BIGINT AS total_flights,
       count(DISTINCT f.flight_info_id)::BIGINT AS flights
FROM flight f JOIN flight_info fi ON f.flight_info_id = fi.flight_info_id
GROUP BY fi.departure_date
"""


def cancellation_rate_by_airport(star: Star) -> DataFrame:
    """Share of each airport name group's facts whose flight was cancelled."""
    flags = star.flight_info.select("flight_info_id", (text_key("status") == "cancelled").alias("is_cancelled"))
    per_pair = star.flight.groupBy("airport_id", "flight_info_id").agg(F.count(F.lit(1)).alias("n"))
    per_airport = (
        per_pair.join(flags, "flight_info_id")
        .groupBy("airport_id")
        .agg(
            F.sum("n").alias("total_flights"),
            F.sum(F.when(F.col("is_cancelled"), F.col("n")).otherwise(0)).alias("cancelled"),
        )
    )
    joined = per_airport.join(star.airport.select("airport_id", F.col("name").alias("airport")), "airport_id")
    grouped = group_text(joined, ["airport"], sums=["total_flights", "cancelled"])
    return grouped.select(
        "airport", "total_flights", "cancelled", percent(F.col("cancelled"), F.col("total_flights")).alias("cancel_pct")
    )


CANCELLATION_RATE_BY_AIRPORT_SQL = """
SELECT min(a.name) AS airport, count(*)::BIGINT AS total_flights,
       count(*) FILTER (WHERE lower(rtrim(fi.status, ' ')) = 'cancelled')::BIGINT AS cancelled,
       CAST(count(*) FILTER (WHERE lower(rtrim(fi.status, ' ')) = 'cancelled') AS DOUBLE) * 100.0
         / count(*) AS cancel_pct
FROM flight f
JOIN airport a ON f.airport_id = a.airport_id
JOIN flight_info fi ON f.flight_info_id = fi.flight_info_id
GROUP BY lower(rtrim(a.name, ' '))
"""


def nationality_share(star: Star) -> DataFrame:
    """Passengers and their percentage per nationality, flown or not."""
    counts = group_text(star.passenger, ["nationality"], counts=[("passengers", F.lit(True))])
    return counts.select(
        "nationality", "passengers", share_of_rows(counts, "passengers", star.passenger).alias("pct")
    )


NATIONALITY_SHARE_SQL = """
SELECT min(nationality) AS nationality, count(*)::BIGINT AS passengers,
       CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM passenger) AS pct
FROM passenger
GROUP BY lower(rtrim(nationality, ' '))
"""


def passenger_retention(star: Star) -> DataFrame:
    """Per month of first departure, the passengers who depart again so many months later.

    Facts are first reduced to one row per passenger and month, so a frequent
    flyer weighs no more than anyone else in what follows.
    """
    months = (
        star.flight.select(id_key("passenger_id").alias("pid"), "flight_info_id")
        .where("pid IS NOT NULL")
        .join(star.flight_info.where("departure_date IS NOT NULL"), "flight_info_id")
        .select("pid", F.trunc("departure_date", "month").alias("month"))
        .distinct()
    )
    first = months.groupBy("pid").agg(F.min("month").alias("cohort"))
    later = F.months_between("month", "cohort").cast("int")
    counts = months.join(first, "pid").groupBy("cohort", later.alias("months_later")).agg(F.count("*").alias("passengers"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        "months_later",
        "passengers",
        "cohort_size",
        (F.col("passengers") * 100 / F.col("cohort_size")).alias("retained_pct"),
    )


PASSENGER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT rtrim(f.passenger_id, ' ') AS pid, date_trunc('month', i.departure_date) AS month
           FROM flight f JOIN flight_info i USING (flight_info_id)
           WHERE i.departure_date IS NOT NULL AND f.passenger_id IS NOT NULL),
c AS (SELECT pid, min(month) AS cohort FROM m GROUP BY pid),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, datediff('month', cohort, month)::INTEGER AS months_later,
       count(*)::BIGINT AS passengers, any_value(cohort_size)::BIGINT AS cohort_size,
       count(*) * 100.0::DOUBLE / any_value(cohort_size) AS retained_pct
FROM m JOIN c USING (pid) JOIN s USING (cohort) GROUP BY cohort, month
"""
