"""Extract: raw feed records to typed staging rows.

Each delivered file is one batch. Records whose arrival airport is exactly one
of the two placeholders ('0', '-') are dropped first, before any conversion,
so they can never make a file fail. Every kept value is then checked against
the staging types and widths; a file with any violation is rejected whole and
its violations go to a quarantine. Kept records of accepted files become
staging rows: dates parsed, ages converted, all other text unchanged.

Rejection is decided per file by a small aggregate (one row per bad file) and
applied with a broadcast anti-join, so the records are never shuffled by file
name: a single huge file cannot pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.functions.dates import DATE_FORMATS, departure_date_format, parse_departure_date
from starflow.functions.text import text_key
from starflow.functions.values import FEED_WIDTHS, age_is_invalid, is_blank, parse_age, too_long
from starflow.session import materialize
from starflow.sources.tables import FEED_FIELDS

# The two arrival values that mark an unusable record.
SENTINEL_ARRIVALS = ("0", "-")


# ---------------------------------------------------------------- SQL helpers for the checks


def _sql_date(t: str) -> str:
    """DuckDB expression: first accepted format's date of text ``t``."""
    parts = []
    for _, rx, pat in DATE_FORMATS:
        fmt = pat.replace("yyyy", "%Y").replace("d", "%d").replace("M", "%m")
        parts.append(
            f"CASE WHEN regexp_full_match({t}, '{rx[1:-1]}') AND year(try_strptime({t}, '{fmt}')) >= 1 "
            f"THEN CAST(try_strptime({t}, '{fmt}') AS DATE) END"
        )
    return "coalesce(" + ", ".join(parts) + ")"


def _sql_format(t: str) -> str:
    """DuckDB expression: name of the first accepted format of text ``t``."""
    whens = []
    for name, rx, pat in DATE_FORMATS:
        fmt = pat.replace("yyyy", "%Y").replace("d", "%d").replace("M", "%m")
        whens.append(
            f"WHEN regexp_full_match({t}, '{rx[1:-1]}') AND year(try_strptime({t}, '{fmt}')) >= 1 THEN '{name}'"
        )
    return "CASE " + " ".join(whens) + " END"


_SQL_AGE_OK = "regexp_full_match(age, ' *-?[0-9]+ *') AND try_cast(trim(age) AS INTEGER) IS NOT NULL"
_SQL_KEPT = "(arrival_airport IS NULL OR arrival_airport NOT IN ('0', '-'))"
_SQL_VIOLATIONS = (
    "SELECT feed_file, record_no, 'age' AS column_name, age AS value, 'not_integer' AS reason\n"
    f"FROM flight_feed WHERE {_SQL_KEPT} AND age IS NOT NULL AND trim(age) <> '' AND NOT ({_SQL_AGE_OK})\n"
    + "".join(
        f"UNION ALL SELECT feed_file, record_no, '{c}', {c}, 'too_long' FROM flight_feed "
        f"WHERE {_SQL_KEPT} AND length(rtrim({c}, ' ')) > {w}\n"
        for c, w in FEED_WIDTHS.items()
    )
)


# ---------------------------------------------------------------- record filters and checks


def is_kept(arrival: Column) -> Column:
    """True unless the arrival airport is exactly a placeholder value."""
    return arrival.isNull() | ~arrival.isin(*SENTINEL_ARRIVALS)


def sentinel_filter(feed: DataFrame) -> DataFrame:
    """Feed records kept after dropping placeholder arrivals."""
    return feed.where(is_kept(F.col("arrival_airport"))).select("feed_file", "record_no", "arrival_airport")


SENTINEL_FILTER_SQL = f"SELECT feed_file, record_no, arrival_airport FROM flight_feed WHERE {_SQL_KEPT}"


def normalize_dates(feed: DataFrame) -> DataFrame:
    """Each distinct raw departure date text with its date and format."""
    texts = feed.select(F.col("departure_date").alias("departure_text")).where("departure_text IS NOT NULL").distinct()
    return texts.select(
        "departure_text",
        parse_departure_date(F.col("departure_text")).alias("date_value"),
        departure_date_format(F.col("departure_text")).alias("format"),
    )


NORMALIZE_DATES_SQL = f"""
SELECT departure_text, {_sql_date('departure_text')} AS date_value, {_sql_format('departure_text')} AS format
FROM (SELECT DISTINCT departure_date AS departure_text FROM flight_feed WHERE departure_date IS NOT NULL)
"""


def _violation_list() -> Column:
    """Array of (column_name, value, reason) for the record's invalid values."""
    checks = [
        F.when(
            age_is_invalid(F.col("age")),
            F.struct(F.lit("age").alias("column_name"), F.col("age").alias("value"), F.lit("not_integer").alias("reason")),
        )
    ] + [
        F.when(
            too_long(F.col(c), w),
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit("too_long").alias("reason")),
        )
        for c, w in FEED_WIDTHS.items()
    ]
    return F.filter(F.array(*checks), lambda v: v.isNotNull())


def violations(feed: DataFrame) -> DataFrame:
    """Every value of a kept record that cannot enter the typed staging table."""
    return (
        feed
        .where(is_kept(F.col("arrival_airport")))
        .select("feed_file", "record_no", F.explode(_violation_list()).alias("v"))
        .select("feed_file", "record_no", "v.column_name", "v.value", "v.reason")
    )


def check_records(feed: DataFrame) -> DataFrame:
    """Every record once: whether it is kept, its typed values and its violations.

    Computing all per-record work in one pass means a batch's raw records are
    read once, however many results (staging, quarantine, file audit) are
    derived from them.
    """
    kept = is_kept(F.col("arrival_airport"))
    return feed.select(
        "feed_file",
        "record_no",
        "received_at",
        kept.alias("kept"),
        F.when(kept, _violation_list()).otherwise(F.array()).alias("violations"),
        *_typed_columns(),
    )


VALIDATE_FEED_SQL = _SQL_VIOLATIONS


def rejected_files(feed: DataFrame) -> DataFrame:
    """Files with at least one violation, with record counts and first bad record."""
    bad = violations(feed).groupBy("feed_file").agg(
        F.count_distinct("record_no").alias("bad_records"), F.min("record_no").alias("first_bad_record")
    )
    sizes = feed.groupBy("feed_file").agg(F.count(F.lit(1)).alias("records"))
    return bad.join(sizes, "feed_file").select("feed_file", "records", "bad_records", "first_bad_record")


REJECT_INVALID_FILES_SQL = f"""
WITH v AS ({_SQL_VIOLATIONS}),
bad AS (SELECT feed_file, count(DISTINCT record_no)::BIGINT AS bad_records, min(record_no) AS first_bad_record
        FROM v GROUP BY feed_file),
sizes AS (SELECT feed_file, count(*)::BIGINT AS records FROM flight_feed GROUP BY feed_file)
SELECT bad.feed_file, sizes.records, bad.bad_records, bad.first_bad_record
FROM bad JOIN sizes USING (feed_file)
"""


def quarantine_records(feed: DataFrame, bad_files: DataFrame) -> DataFrame:
    """Violations of rejected files: one row per violating value and reason."""
    return violations(feed).join(bad_files.select("feed_file"), "feed_file", "left_semi")


# ---------------------------------------------------------------- staging


def _typed_columns() -> list[Column]:
    return [
        "passenger_id",
        "first_name",
        "last_name",
        "gender",
        parse_age(F.col("age")).alias("age"),
        "nationality",
        F.col("airport_name").alias("name"),
        "country_code",
        "country_name",
        "airport_continent",
        "continents",
        parse_departure_date(F.col("departure_date")).alias("departure_date"),
        "arrival_airport",
        "pilot_name",
        F.col("flight_status").alias("status"),
    ]


def typed_records(feed: DataFrame) -> DataFrame:
    """Kept records typed as staging rows, plus ``received_at`` (no file check)."""
    return feed.where(is_kept(F.col("arrival_airport"))).select(
        "feed_file", "record_no", "received_at", *_typed_columns()
    )


def judge_records(checked: DataFrame) -> DataFrame:
    """One row per file that counts its valid records, and one per invalid record with its violations.

    This is all that a load must know of its records before it stages them, from
    one pass over ``check_records`` output. Copies of an invalid record share a
    row; ``records`` counts them.
    """
    number = F.when(F.size("violations") > 0, F.col("record_no")).alias("record_no")
    return checked.groupBy("feed_file", number, F.col("violations").alias("faults")).agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("records"), F.count_if("kept").alias("kept")
    )


def invalid_records(judged: DataFrame) -> DataFrame:
    """Each invalid record of ``judge_records`` output, copies included, for ``checked_quarantine``."""
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("records")))
    return judged.where(F.size("faults") > 0).select("feed_file", "record_no", F.col("faults").alias("violations"), copies)


def checked_bad_files(checked: DataFrame) -> DataFrame:
    """Files with a violation, from ``check_records`` output."""
    return checked.where(F.size("violations") > 0).select("feed_file").distinct()


def checked_files(judged: DataFrame) -> DataFrame:
    """Per file from ``judge_records`` output: received_at, records, staged (0 if rejected) and extract_ok."""
    ok = F.max(F.size("faults")) == 0
    return judged.groupBy("feed_file").agg(
        F.min("received_at").alias("received_at"),
        F.sum("records").alias("records"),
        F.when(ok, F.sum("kept")).otherwise(0).alias("staged"),
        ok.alias("extract_ok"),
    )


def checked_staging(checked: DataFrame, bad_files: DataFrame) -> DataFrame:
    """Staging rows (with received_at) from ``check_records`` output."""
    return (
        checked.where("kept")
        .join(bad_files, "feed_file", "left_anti")
        .select("feed_file", "record_no", "received_at", *[c for c in STAGING_COLUMNS if c not in ("feed_file", "record_no")])
    )


def checked_quarantine(checked: DataFrame, bad_files: DataFrame) -> DataFrame:
    """Violations of rejected files from ``check_records`` output."""
    return (
        checked.join(bad_files, "feed_file", "left_semi")
        .select("feed_file", "record_no", F.explode("violations").alias("v"))
        .select("feed_file", "record_no", "v.column_name", "v.value", "v.reason")
    )


def bad_file_names(feed: DataFrame) -> DataFrame:
    """Names of files the extract rejects (one row per file)."""
    return violations(feed).select("feed_file").distinct()


def staged_records(feed: DataFrame, bad_files: DataFrame | None = None) -> DataFrame:
    """Staging rows of accepted files, with ``received_at`` kept for load order."""
    if bad_files is None:
        bad_files = bad_file_names(feed)
    return typed_records(feed).join(bad_files, "feed_file", "left_anti")


STAGING_COLUMNS = (
    "feed_file",
    "record_no",
    "passenger_id",
    "first_name",
    "last_name",
    "gender",
    "age",
    "nationality",
    "name",
    "country_code",
    "country_name",
    "airport_continent",
    "continents",
    "departure_date",
    "arrival_airport",
    "pilot_name",
    "status",
)


def extract_feed(feed: DataFrame, bad_files: DataFrame | None = None) -> DataFrame:
    """Typed staging rows: kept records of files without violations."""
    return staged_records(feed, bad_files).select(*STAGING_COLUMNS)


STAGING_SQL = f"""
SELECT feed_file, record_no, passenger_id, first_name, last_name, gender,
       CASE WHEN age IS NULL THEN NULL WHEN trim(age) = '' THEN 0
            WHEN {_SQL_AGE_OK} THEN CAST(trim(age) AS INTEGER) END AS age,
       nationality, airport_name AS name, country_code, country_name, airport_continent, continents,
       {_sql_date('departure_date')} AS departure_date, arrival_airport, pilot_name, flight_status AS status
FROM flight_feed
WHERE {_SQL_KEPT} AND feed_file NOT IN (SELECT feed_file FROM ({_SQL_VIOLATIONS}))
"""
EXTRACT_FEED_SQL = STAGING_SQL


def not_null_filter(staging: DataFrame) -> DataFrame:
    """Per load target, staging rows kept and skipped by its leading-key test."""
    tests = (("PASSENGER", "passenger_id"), ("AIRPORT", "name"), ("FLIGHT_INFO", "pilot_name"), ("FLIGHT", "passenger_id"))
    counts = staging.agg(
        *[F.count(c).alias(f"kept_{i}") for i, (_, c) in enumerate(tests)], F.count(F.lit(1)).alias("rows")
    )
    rows = [
        F.struct(
            F.lit(t).alias("table_name"),
            F.col(f"kept_{i}").alias("rows_kept"),
            (F.col("rows") - F.col(f"kept_{i}")).alias("rows_skipped"),
        )
        for i, (t, _) in enumerate(tests)
    ]
    return counts.select(F.inline(F.array(*rows)))


NOT_NULL_FILTER_SQL = f"""
WITH s AS ({STAGING_SQL})
SELECT 'PASSENGER' AS table_name, count(passenger_id)::BIGINT AS rows_kept,
       (count(*) - count(passenger_id))::BIGINT AS rows_skipped FROM s
UNION ALL SELECT 'AIRPORT', count(name)::BIGINT, (count(*) - count(name))::BIGINT FROM s
UNION ALL SELECT 'FLIGHT_INFO', count(pilot_name)::BIGINT, (count(*) - count(pilot_name))::BIGINT FROM s
UNION ALL SELECT 'FLIGHT', count(passenger_id)::BIGINT, (count(*) - count(passenger_id))::BIGINT FROM s
"""


# ---------------------------------------------------------------- feed profiles


def _stack(feed: DataFrame, cols: tuple[str, ...] | list[str], extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (record, column): ``column_name`` and ``value``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return feed.select(*extra, F.inline(pairs))


def text_match_groups(feed: DataFrame) -> DataFrame:
    """Raw spellings that compare equal, per text column, with a display spelling."""
    stacked = _stack(feed, ("gender", "airport_name", "pilot_name", "flight_status")).where("value IS NOT NULL")
    spellings = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("records"))
    return spellings.groupBy("column_name", text_key("value").alias("match_key")).agg(
        F.min("value").alias("display"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("records").alias("records"),
    )


TEXT_MATCH_GROUPS_SQL = "UNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, lower(rtrim({c}, ' ')) AS match_key, min({c}) AS display,
       count(DISTINCT {c})::BIGINT AS spellings, count(*)::BIGINT AS records
FROM flight_feed WHERE {c} IS NOT NULL GROUP BY 2
"""
    for c in ("gender", "airport_name", "pilot_name", "flight_status")
)


def feed_profile(feed: DataFrame) -> DataFrame:
    """Per raw text column: records, NULLs, blanks, distinct values, longest value."""
    values = _stack(feed, FEED_FIELDS).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy("column_name").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(is_blank(F.col("value")), F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )


FEED_PROFILE_SQL = "UNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS records, (count(*) - count({c}))::BIGINT AS nulls,
       count(*) FILTER (WHERE trim({c}, ' ') = '')::BIGINT AS blanks,
       count(DISTINCT {c})::BIGINT AS distinct_values, max(length({c}))::INTEGER AS max_length
FROM flight_feed
"""
    for c in FEED_FIELDS
)


def date_format_profile(feed: DataFrame) -> DataFrame:
    """Records per month of receipt and departure date format."""
    per_text = feed.groupBy(
        F.date_format("received_at", "yyyy-MM").alias("received_month"), "departure_date"
    ).agg(F.count(F.lit(1)).alias("n"))
    fmt = F.when(F.col("departure_date").isNull(), F.lit("missing")).otherwise(
        F.coalesce(departure_date_format(F.col("departure_date")), F.lit("invalid"))
    )
    return per_text.groupBy("received_month", fmt.alias("format")).agg(F.sum("n").alias("records"))


DATE_FORMAT_PROFILE_SQL = f"""
SELECT strftime(received_at, '%Y-%m') AS received_month,
       CASE WHEN departure_date IS NULL THEN 'missing'
            ELSE coalesce({_sql_format('departure_date')}, 'invalid') END AS format,
       count(*)::BIGINT AS records
FROM flight_feed GROUP BY 1, 2
"""


def late_records(feed: DataFrame) -> DataFrame:
    """Per month of receipt, staged records that arrived over 30 days after departure."""
    staged = staged_records(feed)
    lag = F.datediff(F.to_date("received_at"), F.col("departure_date"))
    return staged.groupBy(F.date_format("received_at", "yyyy-MM").alias("received_month")).agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(F.col("departure_date").isNull()).alias("undated"),
        F.count_if(lag > 30).alias("late"),
        F.max(lag).alias("max_lag_days"),
    )


LATE_RECORDS_SQL = f"""
WITH s AS ({STAGING_SQL}),
r AS (SELECT s.*, ff.received_at FROM s JOIN flight_feed ff USING (feed_file, record_no))
SELECT strftime(received_at, '%Y-%m') AS received_month, count(*)::BIGINT AS staged,
       count(*) FILTER (WHERE departure_date IS NULL)::BIGINT AS undated,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - departure_date > 30)::BIGINT AS late,
       max(CAST(received_at AS DATE) - departure_date)::INTEGER AS max_lag_days
FROM r GROUP BY 1
"""


def _record_digest() -> Column:
    """SHA-256 of a record's 15 fields, each led by its length, so that only equal records are written alike."""
    fields = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in FEED_FIELDS]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def duplicate_records(feed: DataFrame) -> DataFrame:
    """Groups of records repeated within one file (all 15 fields equal).

    Records are compared by their SHA-256 digests, so that their text, most of
    the feed, need not be shuffled.
    """
    return (
        feed.groupBy("feed_file", _record_digest().alias("digest"))
        .agg(F.min("record_no").alias("first_record_no"), F.count(F.lit(1)).alias("copies"))
        .where("copies >= 2")
        .select("feed_file", "first_record_no", "copies")
    )


DUPLICATE_RECORDS_SQL = f"""
SELECT feed_file, min(record_no) AS first_record_no, count(*)::BIGINT AS copies
FROM flight_feed GROUP BY feed_file, {', '.join(FEED_FIELDS)}
HAVING count(*) >= 2
"""


def _record_fingerprint(seed: int) -> Column:
    # NULL-safe: each field is encoded with a presence flag before hashing.
    parts = [F.col("record_no").cast("string")]
    for c in FEED_FIELDS:
        parts.append(F.when(F.col(c).isNull(), F.lit("\u0000N")).otherwise(F.concat(F.lit("\u0000V"), F.col(c))))
    return F.xxhash64(F.lit(seed), F.concat(*parts))


def resent_files(feed: DataFrame) -> DataFrame:
    """Files whose content is an exact copy of a file received earlier.

    Files are first grouped by a content fingerprint (record count and two
    order-independent 64-bit hashes), and each candidate is then checked
    record by record against the earliest file of its group, so a hash
    collision can never produce a false match.
    """
    per_file = feed.groupBy("feed_file", "received_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.bit_xor(_record_fingerprint(1)).alias("h1"),
        F.bit_xor(_record_fingerprint(2)).alias("h2"),
    )
    first = per_file.groupBy("records", "h1", "h2").agg(
        F.min(F.struct("received_at", "feed_file")).alias("first"), F.count(F.lit(1)).alias("files")
    )
    candidates = (
        per_file.join(first.where("files >= 2"), ["records", "h1", "h2"])
        .where(F.col("feed_file") != F.col("first.feed_file"))
        .select("feed_file", F.col("first.feed_file").alias("original_file"), "records")
    )
    candidates = materialize(candidates)
    copy = feed.join(candidates, "feed_file")
    originals = candidates.select("original_file").distinct()
    orig = feed.select(
        F.col("feed_file").alias("original_file"), "record_no", *[F.col(c).alias(f"o_{c}") for c in FEED_FIELDS]
    ).join(originals, "original_file", "left_semi")
    same = F.lit(True)
    for c in FEED_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"o_{c}"))
    matched = (
        copy.join(orig, ["original_file", "record_no"])
        .where(same)
        .groupBy("feed_file", "original_file", "records")
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    return matched.where("matched = records").select("feed_file", "original_file", "records")


RESENT_FILES_SQL = f"""
WITH files AS (SELECT feed_file, min(received_at) AS received_at, count(*) AS records FROM flight_feed GROUP BY 1),
pairs AS (
  SELECT a.feed_file, b.feed_file AS original_file, a.records, b.received_at AS orec
  FROM files a JOIN files b ON a.records = b.records
   AND (b.received_at < a.received_at OR (b.received_at = a.received_at AND b.feed_file < a.feed_file))
),
matched AS (
  SELECT p.feed_file, p.original_file, p.records, p.orec, count(*) AS m
  FROM pairs p
  JOIN flight_feed x ON x.feed_file = p.feed_file
  JOIN flight_feed y ON y.feed_file = p.original_file AND y.record_no = x.record_no
   AND {' AND '.join(f'x.{c} IS NOT DISTINCT FROM y.{c}' for c in FEED_FIELDS)}
  GROUP BY 1, 2, 3, 4
),
eq AS (SELECT * FROM matched WHERE m = records)
SELECT feed_file, arg_min(original_file, (orec, original_file)) AS original_file, any_value(records)::BIGINT AS records
FROM eq GROUP BY feed_file
"""
