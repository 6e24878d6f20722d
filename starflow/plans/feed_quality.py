"""Feed delivery and quality trends, for watching senders over time.

* Delivery lag per departure airport: how many days after departure the
  records of each airport arrive, and how many arrive over 30 days late.
* Quarantine summary: per month of receipt and violation reason, how many
  files, records and values the extract rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.text import text_key
from starflow.plans.extract import STAGING_SQL, VALIDATE_FEED_SQL, staged_records, violations

LATE_AFTER_DAYS = 30


def load_lag_by_airport(feed: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per departure airport name group: dated staged records, mean and
    largest lag in days between departure and receipt, and late records.

    Records are first aggregated per raw spelling (a hash aggregate), then
    the few spellings are folded by match key.
    """
    staged = staged_records(feed).where(F.col("departure_date").isNotNull() & F.col("name").isNotNull())
    lag = F.datediff(F.to_date("received_at"), F.col("departure_date"))
    per_spelling = staged.groupBy(F.col("name").alias("airport")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(lag).alias("lag_total"),
        F.max(lag).alias("max_lag_days"),
        F.count_if(lag > late_after_days).alias("late_records"),
    )
    folded = per_spelling.groupBy(text_key("airport").alias("k")).agg(
        F.min("airport").alias("airport"),
        F.sum("records").alias("records"),
        F.sum("lag_total").alias("lag_total"),
        F.max("max_lag_days").alias("max_lag_days"),
        F.sum("late_records").alias("late_records"),
    )
    return folded.select(
        "airport",
        "records",
        (F.col("lag_total").cast("double") / F.col("records")).alias("avg_lag_days"),
        F.col("max_lag_days").cast("int").alias("max_lag_days"),
        "late_records",
    )


LOAD_LAG_BY_AIRPORT_SQL = f"""
WITH s AS ({STAGING_SQL}),
r AS (SELECT s.name, s.departure_date, CAST(ff.received_at AS DATE) - s.departure_date AS lag
      FROM s JOIN flight_feed ff USING (feed_file, record_no)
      WHERE s.departure_date IS NOT NULL AND s.name IS NOT NULL)
SELECT min(name) AS airport, count(*)::BIGINT AS records, avg(lag)::DOUBLE AS avg_lag_days,
       max(lag)::INTEGER AS max_lag_days, count(*) FILTER (WHERE lag > 30)::BIGINT AS late_records
FROM r GROUP BY lower(rtrim(name, ' '))
"""


def quarantine_summary(feed: DataFrame) -> DataFrame:
    """Per month of receipt and reason: rejected files, records and values."""
    months = feed.groupBy("feed_file").agg(F.date_format(F.min("received_at"), "yyyy-MM").alias("received_month"))
    found = violations(feed).join(months, "feed_file")
    return found.groupBy("received_month", "reason").agg(
        F.count_distinct("feed_file").alias("files"),
        F.count_distinct("feed_file", "record_no").alias("records"),
        F.count(F.lit(1)).alias("values"),
    )


QUARANTINE_SUMMARY_SQL = f"""
WITH v AS ({VALIDATE_FEED_SQL}),
m AS (SELECT feed_file, strftime(min(received_at), '%Y-%m') AS received_month FROM flight_feed GROUP BY 1)
SELECT m.received_month, v.reason, count(DISTINCT v.feed_file)::BIGINT AS files,
       count(DISTINCT (v.feed_file, v.record_no))::BIGINT AS records, count(*)::BIGINT AS values
FROM v JOIN m USING (feed_file)
GROUP BY 1, 2
"""
