"""Steps over the whole feed that must leave its records, or most of their text, where they are."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starflow import jobs
from starflow.functions.values import FEED_WIDTHS
from starflow.plans.extract import check_records, checked_quarantine, duplicate_records, invalid_records, judge_records
from starflow.plans.merge import merge_flight_fact
from starflow.session import materialize, run_dir
from starflow.sources.tables import FEED_FIELDS, FEED_SCHEMA, STAR_SCHEMAS, Star, read_feed


def plan_of(rows, capsys) -> str:
    capsys.readouterr()
    rows.explain()
    return capsys.readouterr().out


@pytest.fixture
def wide_feed(spark):
    """A folder with a made-up feed of 20,000 records in 10 files, one of them invalid."""
    folder = run_dir(spark, "tables")
    text = {name: F.substring(F.md5(F.concat(F.lit(name), F.col("id").cast("string"))), 1, 10) for name in FEED_FIELDS}
    text |= {name: F.lit("same") for name in ("airport_name", "country_code", "country_name", "airport_continent", "continents")}
    text |= {"age": F.when(F.col("id") == 7, "old").otherwise("30"), "arrival_airport": F.lit("ABC")}
    text |= {name: F.substring(text[name], 1, width) for name, width in FEED_WIDTHS.items()}
    file = F.concat(F.lit("f"), (F.col("id") % 10).cast("string"))
    columns = {"feed_file": file, "record_no": F.col("id"), "received_at": F.lit("2022-01-01"), **text}
    rows = spark.range(20000).select(*[columns[f.name].cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])
    rows.write.parquet(f"{folder}/flight_feed.parquet")
    return folder


@pytest.fixture
def low_threshold(spark):
    """Joins send only tables far smaller than the test's feed, as with a large one."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rejected_files_are_sent_to_the_records(spark, wide_feed, low_threshold, monkeypatch, capsys):
    written, materialize = [], jobs.materialize
    monkeypatch.setattr(jobs, "materialize", lambda rows: written.append(plan_of(rows, capsys)) or materialize(rows))
    assert jobs._staging(spark, wide_feed).count() == 18000
    assert "BroadcastHashJoin" in written[-1] and "hashpartitioning" not in written[-1]


def test_trips_are_not_shuffled_by_airport(spark, wide_feed, low_threshold, capsys):
    star = Star(**{name: materialize(spark.createDataFrame([], schema)) for name, schema in STAR_SCHEMAS.items()})
    plan = plan_of(merge_flight_fact(jobs._staging(spark, wide_feed), star), capsys)
    assert "hashpartitioning(k_pilot_name" in plan and "hashpartitioning(k_name" not in plan


def test_repeated_records_are_found_without_shuffling_their_text(spark, capsys):
    blank = dict.fromkeys(FEED_FIELDS, "x")
    records = [
        blank, blank,
        {**blank, "first_name": None}, {**blank, "first_name": ""}, {**blank, "first_name": "-"},
        {**blank, "first_name": "ab", "last_name": "c"}, {**blank, "first_name": "a", "last_name": "bc"},
        {**blank, "first_name": None},
    ]
    values = [{"feed_file": "f", "record_no": n, "received_at": None, **r} for n, r in enumerate(records, 1)]
    feed = spark.createDataFrame([tuple(v[name] for name in FEED_SCHEMA.names) for v in values], FEED_SCHEMA)
    found = duplicate_records(feed)
    assert sorted(map(tuple, found.collect())) == [("f", 1, 2), ("f", 3, 2)]
    exchanges = [line for line in plan_of(found, capsys).splitlines() if "Exchange" in line]
    assert exchanges and not any("pilot_name" in line for line in exchanges)


def test_added_facts_are_found_without_a_join(spark, wide_feed, capsys):
    folder = run_dir(spark, "tables")
    dated = read_feed(spark, wide_feed).withColumn("departure_date", F.lit("2022-01-02"))
    dated.write.parquet(f"{folder}/flight_feed.parquet")
    for name, schema in STAR_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    added = jobs.load_from_staging(spark, folder)
    assert added.count() == 18000
    plan = plan_of(added, capsys)
    assert "LeftSemi" not in plan
    # The outermost join is the one with airports.
    assert "airport_id" in next(line for line in plan.splitlines() if "Join" in line)


def reads_feed(rows) -> bool:
    return any("flight_feed" in file for file in rows.inputFiles())


def test_replayed_file_is_picked_from_the_feed_once(spark, wide_feed, monkeypatch):
    files = read_feed(spark, wide_feed).select("feed_file", "received_at", F.lit("loaded").alias("outcome")).distinct()
    growth = spark.createDataFrame([("FLIGHT", 0)], "table_name string, rows_added bigint")
    given = []
    monkeypatch.setattr(jobs, "_load", lambda *args: (None, SimpleNamespace(files=files)))
    monkeypatch.setattr(jobs, "load_feed", lambda wh, feed, replay: given.append(feed) or SimpleNamespace(growth=growth))
    jobs.replay_file(spark, wide_feed)
    assert {r.feed_file for r in given[0].collect()} == {"f9"} and not reads_feed(given[0])


def test_judged_records_keep_repeated_and_unnumbered_ones(spark):
    """Made-up records: two wrong values, the same again, no number, a placeholder arrival and a right one."""
    wrong = {"age": "old", "gender": "x" * 11}
    records = [(1, wrong), (1, wrong), (None, {"age": "?"}), (None, {"age": "?"}), (4, {"arrival_airport": "0", **wrong}), (5, {})]
    values = [{**dict.fromkeys(FEED_FIELDS), "feed_file": "f", "record_no": n, "received_at": None, **r} for n, r in records]
    checked = check_records(spark.createDataFrame([tuple(v[name] for name in FEED_SCHEMA.names) for v in values], FEED_SCHEMA))
    judged = judge_records(checked)
    assert judged.count() == 3
    bad = checked.select("feed_file").distinct()
    found = [sorted(map(tuple, checked_quarantine(rows, bad).collect()), key=str) for rows in (checked, invalid_records(judged))]
    assert len(found[0]) == 6 and found[0] == found[1]


def test_interrupted_file_is_picked_from_the_feed_once(spark, wide_feed, monkeypatch):
    given = []
    monkeypatch.setattr(jobs, "new_warehouse", lambda *args: None)
    monkeypatch.setattr(jobs, "star_row_counts", lambda wh: None)
    monkeypatch.setattr(jobs, "load_feed", lambda wh, feed, *rules: given.append(feed))
    jobs.resume_interrupted_load(spark, wide_feed)
    assert [rows.count() for rows in given] == [18000, 2000, 20000]
    assert [reads_feed(rows) for rows in given] == [True, False, True]
