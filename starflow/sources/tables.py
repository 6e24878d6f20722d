"""Table names, schemas and readers for the raw feed and the star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 15 data fields of a feed record, by lower-case column name, in CSV order.
FEED_FIELDS = (
    "passenger_id",
    "first_name",
    "last_name",
    "gender",
    "age",
    "nationality",
    "airport_name",
    "country_code",
    "country_name",
    "airport_continent",
    "continents",
    "departure_date",
    "arrival_airport",
    "pilot_name",
    "flight_status",
)

# CSV header of each feed field, in the same order.
FEED_HEADERS = (
    "Passenger ID",
    "First Name",
    "Last Name",
    "Gender",
    "Age",
    "Nationality",
    "Airport Name",
    "Country Code",
    "Country Name",
    "Airport Continent",
    "Continents",
    "Departure Date",
    "Arrival Airport",
    "Pilot Name",
    "Flight Status",
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(f, T.StringType()) for f in FEED_FIELDS]
)

PASSENGER_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("nationality", T.StringType()),
    ]
)
AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField("airport_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("airport_continent", T.StringType()),
        T.StructField("continents", T.StringType()),
    ]
)
FLIGHT_INFO_SCHEMA = T.StructType(
    [
        T.StructField("flight_info_id", T.LongType()),
        T.StructField("pilot_name", T.StringType()),
        T.StructField("departure_date", T.DateType()),
        T.StructField("arrival_airport", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("passenger_id", T.StringType()),
        T.StructField("airport_id", T.LongType()),
        T.StructField("flight_info_id", T.LongType()),
    ]
)

# Typed staging rows: one per kept record of an accepted feed file. The time of
# receipt lets a load take the files in order without reading the feed again.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("passenger_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("airport_continent", T.StringType()),
        T.StructField("continents", T.StringType()),
        T.StructField("departure_date", T.DateType()),
        T.StructField("arrival_airport", T.StringType()),
        T.StructField("pilot_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Star tables in load order (dimensions, then the fact) with their schemas.
STAR_SCHEMAS = {
    "passenger": PASSENGER_SCHEMA,
    "airport": AIRPORT_SCHEMA,
    "flight_info": FLIGHT_INFO_SCHEMA,
    "flight": FLIGHT_SCHEMA,
}


@dataclass(frozen=True)
class Star:
    """The four star tables as DataFrames."""

    passenger: DataFrame
    airport: DataFrame
    flight_info: DataFrame
    flight: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Star":
        values = {n: self.table(n) for n in STAR_SCHEMAS}
        values.update(tables)
        return Star(**values)


def read_parquet_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_star(spark: SparkSession, tables_dir: str) -> Star:
    """The four star tables stored as parquet below ``tables_dir``."""
    return Star(**{n: read_parquet_table(spark, tables_dir, n) for n in STAR_SCHEMAS})


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed table (one row per delivered CSV record, all text)."""
    return read_parquet_table(spark, tables_dir, "flight_feed")


def empty_star(spark: SparkSession) -> Star:
    """Four empty star tables."""
    return Star(**{n: spark.createDataFrame([], s) for n, s in STAR_SCHEMAS.items()})
