"""Runnable jobs: each takes a SparkSession and the folder holding the tables
(``flight_feed``, ``passenger``, ``airport``, ``flight_info``, ``flight`` as
``<name>.parquet``) and returns its result as a DataFrame.

Jobs that write (extract, loads, model lifecycle, reports) do so in a new
folder below the session's shared scratch folder (``spark.checkpoint.dir``)
and never touch the input tables: a load starts from a warehouse seeded with
the given tables and appends to that copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.functions.text import id_key, text_key
from starflow.plans import approx, extract, feed_quality, merge, passengers, quality, render, repair, reports, unloaded
from starflow.plans.load import LoadRules
from starflow.plans.load_job import LoadOutcome, load_feed, load_staging
from starflow.session import materialize, run_dir
from starflow.sources.feed_csv import read_large_csv
from starflow.sources.tables import FEED_SCHEMA, STAR_SCHEMAS, read_feed, read_star
from starflow.sources.warehouse import Warehouse


# ---------------------------------------------------------------- reports


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each star table."""
    return reports.table_row_counts(read_star(spark, tables_dir))


def gender_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of passengers per gender."""
    return reports.gender_share(read_star(spark, tables_dir))


def nationality_month_pivot(spark: SparkSession, tables_dir: str, year: int = 2022) -> DataFrame:
    """Facts per nationality and month of ``year``."""
    return reports.nationality_month_pivot(read_star(spark, tables_dir), year)


def flights_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per airport country."""
    return reports.flights_by_country(read_star(spark, tables_dir))


def top_airports(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The busiest airport names by fact rows."""
    return reports.top_airports(read_star(spark, tables_dir), k)


def flights_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight-info rows per status."""
    return reports.flights_by_status(read_star(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The busiest airport countries by fact rows."""
    return reports.top_countries(read_star(spark, tables_dir), k)


def top_continents(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The busiest airport continent codes by fact rows."""
    return reports.top_continents(read_star(spark, tables_dir), k)


def top_gender_age(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The most frequent (gender, age) pairs among facts."""
    return reports.top_gender_age(read_star(spark, tables_dir), k)


def flights_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per MM-yyyy departure month."""
    return reports.flights_by_month(read_star(spark, tables_dir))


def flight_detail_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts with passenger and flight attributes."""
    return reports.flight_detail_view(read_star(spark, tables_dir))


def flight_airport_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts with their departure airport."""
    return reports.flight_airport_view(read_star(spark, tables_dir))


def nationality_peak_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each nationality's busiest departure month."""
    return reports.nationality_peak_month(read_star(spark, tables_dir))


def distinct_passengers_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct passengers and facts per airport name."""
    return reports.distinct_passengers_by_airport(read_star(spark, tables_dir))


def arrivals_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per arrival airport code."""
    return reports.arrivals_by_code(read_star(spark, tables_dir))


def flights_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per airport country and departure month."""
    return reports.flights_by_country_month(read_star(spark, tables_dir))


def status_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status's share of a month's facts."""
    return reports.status_share_by_month(read_star(spark, tables_dir))


def pilot_flight_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts, flights, passengers and date span per pilot."""
    return reports.pilot_flight_counts(read_star(spark, tables_dir))


def frequent_flyers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The passengers with the most facts."""
    return reports.frequent_flyers(read_star(spark, tables_dir), k)


def age_band_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per continent and ten-year age band."""
    return reports.age_band_by_continent(read_star(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most frequent (country, arrival code) pairs."""
    return reports.top_routes(read_star(spark, tables_dir), k)


def flights_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily facts and distinct flights."""
    return reports.flights_by_day(read_star(spark, tables_dir))


def cancellation_rate_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled share of each airport's facts."""
    return reports.cancellation_rate_by_airport(read_star(spark, tables_dir))


def nationality_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of passengers per nationality."""
    return reports.nationality_share(read_star(spark, tables_dir))


def passenger_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers of each first month who fly again in later months."""
    return reports.passenger_retention(read_star(spark, tables_dir))


# ---------------------------------------------------------------- extract side


def sentinel_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records kept after dropping placeholder arrivals."""
    return extract.sentinel_filter(read_feed(spark, tables_dir))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw departure dates with their parsed date and format."""
    return extract.normalize_dates(read_feed(spark, tables_dir))


def validate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that cannot enter staging, with its reason."""
    return extract.violations(read_feed(spark, tables_dir))


def reject_invalid_files(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Files the extract rejects; their violations are written to ``quarantine``."""
    feed = read_feed(spark, tables_dir)
    bad = materialize(extract.rejected_files(feed))
    target = quarantine or run_dir(spark, "quarantine")
    extract.quarantine_records(feed, bad).write.mode("append").parquet(target)
    return bad


def extract_feed(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Typed staging rows of accepted files, written to the staging table."""
    wh = warehouse or new_warehouse(spark)
    checked = materialize(extract.check_records(read_feed(spark, tables_dir)))
    bad = materialize(extract.checked_bad_files(checked))
    extract.checked_quarantine(checked, bad).write.mode("append").parquet(f"{wh.location}/_quarantine")
    wh.replace_staging(extract.checked_staging(checked, bad))
    return wh.table("staging").select(*extract.STAGING_COLUMNS)


def extract_csv(warehouse: Warehouse, path: str) -> DataFrame:
    """Extract one large CSV file, read by many tasks, as one batch into the staging table.

    A single invalid value in a kept record rejects the whole file: its invalid
    values go to the warehouse's quarantine, staging stays as it was and
    ``ValueError`` is raised. Fields must hold no line breaks.
    """
    checked = materialize(extract.check_records(read_large_csv(warehouse.spark, path)))
    invalid = checked.where(F.size("violations") > 0)
    if not invalid.isEmpty():
        quarantine = f"{warehouse.location}/_quarantine"
        extract.checked_quarantine(invalid, invalid.select("feed_file").distinct()).write.mode("append").parquet(quarantine)
        raise ValueError(f"{path} holds invalid values, listed in {quarantine}; staging is unchanged")
    warehouse.replace_staging(checked.where("kept"))
    return warehouse.table("staging").select(*extract.STAGING_COLUMNS)


def not_null_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows each load target keeps and skips."""
    return extract.not_null_filter(extract.extract_feed(read_feed(spark, tables_dir)))


def text_match_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings grouped the way the warehouse compares text."""
    return extract.text_match_groups(read_feed(spark, tables_dir))


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, blanks, distinct values and longest value per feed column."""
    return extract.feed_profile(read_feed(spark, tables_dir))


def date_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per month of receipt and date format."""
    return extract.date_format_profile(read_feed(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged records received over 30 days after departure, per month."""
    return extract.late_records(read_feed(spark, tables_dir))


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records repeated within one feed file."""
    return extract.duplicate_records(read_feed(spark, tables_dir))


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that are exact copies of an earlier file."""
    return extract.resent_files(read_feed(spark, tables_dir))


def load_lag_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between departure and receipt per departure airport."""
    return feed_quality.load_lag_by_airport(read_feed(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected files, records and values per month of receipt and reason."""
    return feed_quality.quarantine_summary(read_feed(spark, tables_dir))


# ---------------------------------------------------------------- merge previews and checks


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of the whole feed, written once so that each preview
    reads typed rows instead of redoing the extract.

    The names of rejected files are written first: Spark then knows how few
    they are and sends them to the records, which stay where they are.
    """
    feed = read_feed(spark, tables_dir)
    return materialize(extract.staged_records(feed, materialize(extract.bad_file_names(feed))))


def merge_passenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers a load of the whole feed would insert."""
    return merge.merge_passenger(_staging(spark, tables_dir), read_star(spark, tables_dir).passenger)


def merge_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports a load of the whole feed would insert."""
    return merge.merge_airport(_staging(spark, tables_dir), read_star(spark, tables_dir).airport)


def merge_flight_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights a load of the whole feed would insert."""
    return merge.merge_flight_info(_staging(spark, tables_dir), read_star(spark, tables_dir).flight_info)


def merge_flight_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact triples a load of the whole feed would insert."""
    return merge.merge_flight_fact(_staging(spark, tables_dir), read_star(spark, tables_dir))


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys new flights would get."""
    return merge.surrogate_keys(_staging(spark, tables_dir), read_star(spark, tables_dir).flight_info)


def resolve_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport and flight keys of each staged record."""
    return merge.resolve_fact_keys(_staging(spark, tables_dir), read_star(spark, tables_dir))


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key violations of the star tables."""
    return quality.primary_key_check(read_star(spark, tables_dir))


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts pointing at no dimension row."""
    return quality.foreign_key_check(read_star(spark, tables_dir))


def duplicate_fact_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key triples held by more than one fact."""
    return quality.duplicate_fact_triples(read_star(spark, tables_dir).flight)


def airport_namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport names shared by several airports."""
    return quality.airport_namesakes(read_star(spark, tables_dir))


def case_variant_passenger_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger ids equal to another when case is ignored."""
    return quality.case_variant_passenger_ids(read_star(spark, tables_dir))


def changed_passenger_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed values disagreeing with stored passenger attributes."""
    return quality.changed_passenger_attributes(_staging(spark, tables_dir), read_star(spark, tables_dir).passenger)


def flight_info_null_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight rows repeated because of NULL attributes."""
    return quality.flight_info_null_duplicates(read_star(spark, tables_dir).flight_info)


def passenger_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of each passenger's attributes, from the stored row and the whole feed."""
    checked = materialize(extract.check_records(read_feed(spark, tables_dir)))
    staged = extract.checked_staging(checked, extract.checked_bad_files(checked))
    return passengers.passenger_history(staged, read_star(spark, tables_dir).passenger)


def flight_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight's passengers in alphabetical order."""
    return passengers.flight_manifest(read_star(spark, tables_dir))


def unloaded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why records of the feed give no fact when it is loaded."""
    return unloaded.unloaded_records(read_feed(spark, tables_dir), read_star(spark, tables_dir).passenger)


def unused_dimension_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rows no fact refers to."""
    return quality.unused_dimension_rows(read_star(spark, tables_dir))


# ---------------------------------------------------------------- warehouse jobs


def new_warehouse(spark: SparkSession, tables_dir: str | None = None) -> Warehouse:
    """A new warehouse database in the scratch folder, seeded from ``tables_dir``."""
    wh = Warehouse(spark, f"starflow_{uuid.uuid4().hex[:12]}", run_dir(spark, "warehouse"))
    if tables_dir is None:
        wh.create_model()
    else:
        wh.seed(read_star(spark, tables_dir))
    return wh


def _load(spark: SparkSession, tables_dir: str, rules: LoadRules = LoadRules()) -> tuple[Warehouse, LoadOutcome]:
    wh = new_warehouse(spark, tables_dir)
    outcome = load_feed(wh, read_feed(spark, tables_dir), rules, quarantine=f"{wh.location}/_quarantine")
    return wh, outcome


def load_feed_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every feed file, in arrival order, into a copy of the given tables."""
    return _load(spark, tables_dir)[1].growth


def file_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the incremental load did with each feed file."""
    return _load(spark, tables_dir)[1].files.select(
        "feed_file", "records", "staged", "outcome", "new_passengers", "new_airports", "new_flight_infos", "new_flights"
    )


def load_from_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the feed into staging, then load staging as a job of its own; the
    facts that this added, with their airport and flight."""
    wh = new_warehouse(spark, tables_dir)
    extract_feed(spark, tables_dir, wh)
    # New keys lie above all earlier ones, so the first tells which facts were added.
    first = load_staging(wh).plan.flight.agg(F.min("id")).first()[0]
    facts = wh.table("flight").where(F.col("id") >= F.lit(first).cast("bigint"))
    airports = wh.table("airport").select(
        "airport_id", text_key("name").alias("airport_name"), text_key("country_name").alias("country_name")
    )
    flights = wh.table("flight_info").select(
        "flight_info_id", "departure_date", *[text_key(c).alias(c) for c in ("pilot_name", "arrival_airport", "status")]
    )
    # Airports come last: their names would be shuffled along with the facts.
    return (
        facts.join(flights.distinct(), "flight_info_id")
        .join(airports.distinct(), "airport_id")
        .select(
            id_key("passenger_id").alias("passenger_id"),
            "airport_name", "country_name", "pilot_name", "departure_date", "arrival_airport", "status",
        )
    )


def load_feed_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental load with NULL-safe flight matching."""
    return _load(spark, tables_dir, LoadRules(null_safe_flight_info=True))[1].growth


def load_feed_airport_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental load matching airports on name and country."""
    return _load(spark, tables_dir, LoadRules(airport_by_country=True))[1].growth


def repair_star(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Repair a warehouse's flights and facts; the facts that stay.

    Facts move before the flights they leave go, so every fact has its flight
    at any time. Removed facts and the reason go to the warehouse's quarantine first.
    """
    wh = warehouse or new_warehouse(spark, tables_dir)
    repaired = repair.repair_star(wh.star())
    repaired.removed.write.mode("append").parquet(f"{wh.location}/_removed_facts")
    wh.replace_table("flight", repaired.flight)
    wh.replace_table("flight_info", repaired.flight_info)
    return wh.table("flight")


def rebuild_star_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop and recreate the model, then load the whole feed from empty."""
    wh = new_warehouse(spark, tables_dir)
    wh.drop_model()
    wh.create_model()
    load_feed(wh, read_feed(spark, tables_dir))
    return star_row_counts(wh)


def replay_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the last loaded file a second time and report what it added."""
    wh, outcome = _load(spark, tables_dir)
    last = (
        outcome.files.where("outcome = 'loaded'")
        .orderBy(F.col("received_at").desc(), F.col("feed_file").desc())
        .select("feed_file")
        .limit(1)
    )
    feed = read_feed(spark, tables_dir).join(last, "feed_file", "left_semi")
    # The load reads its records more than once: the file's own are then read, not the whole feed.
    return load_feed(wh, materialize(feed), replay=True).growth.select("table_name", "rows_added")


def resume_interrupted_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a load interrupted before the last file's facts, then finish it."""
    feed = read_feed(spark, tables_dir)
    wh = new_warehouse(spark, tables_dir)
    accepted = feed.join(extract.bad_file_names(feed), "feed_file", "left_anti")
    last = (
        accepted.select("feed_file", "received_at")
        .distinct()
        .orderBy(F.col("received_at").desc(), F.col("feed_file").desc())
        .limit(1)
        .select("feed_file")
    )
    last = materialize(last)
    load_feed(wh, feed.join(last, "feed_file", "left_anti"))
    # The load reads its records more than once: the file's own are then read, not the whole feed.
    load_feed(wh, materialize(feed.join(last, "feed_file", "left_semi")), LoadRules(dimensions_only=True))
    load_feed(wh, feed)
    return star_row_counts(wh)


def star_row_counts(wh: Warehouse) -> DataFrame:
    """Row count of each star table of a warehouse."""
    rows = [(t.upper(), wh.table(t).count()) for t in STAR_SCHEMAS]
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint")


def create_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create missing star tables (keeping existing ones) and describe them."""
    wh = new_warehouse(spark, tables_dir)
    wh.create_model()
    rows = []
    for t in STAR_SCHEMAS:
        n = wh.table(t).count()
        for i, field in enumerate(wh.table(t).schema.fields, start=1):
            rows.append((t.upper(), field.name.lower(), i, field.dataType.simpleString(), n))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal int, data_type string, row_count bigint"
    )


def drop_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the fact, then the dimensions; staging stays."""
    wh = new_warehouse(spark, tables_dir)
    wh.replace_staging(extract.staged_records(empty_feed_like(spark)))
    wh.drop_model()
    rows = [(t.upper(), wh.exists(t)) for t in (*STAR_SCHEMAS, "staging")]
    return spark.createDataFrame(rows, "table_name string, exists_after boolean")


def empty_feed_like(spark: SparkSession) -> DataFrame:
    """A feed with no records, for creating an empty staging table."""
    return spark.createDataFrame([], FEED_SCHEMA)


def report_bundle(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the ten reports as the warehouse's text report; return its lines."""
    lines = materialize(render.report_lines(read_star(spark, tables_dir)))
    (warehouse or new_warehouse(spark)).write_report(lines)
    return lines


def render_report_section(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The top-countries section as text lines, appended to the warehouse's report."""
    lines = materialize(render.render_top_countries(read_star(spark, tables_dir)))
    (warehouse or new_warehouse(spark)).write_report(lines, append=True)
    return lines


# ---------------------------------------------------------------- approximate statistics


def approx_distinct_passengers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct passengers per airport country."""
    return approx.approx_distinct_passengers_by_country(read_star(spark, tables_dir))


def approx_top_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed's busiest departure airports."""
    return approx.approx_top_airports(read_feed(spark, tables_dir))


def approx_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile age per gender."""
    return approx.approx_age_quantiles(read_star(spark, tables_dir).passenger)
