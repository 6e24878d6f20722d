"""The star schema as managed parquet tables in a Spark catalog database.

The database lives at a folder the caller names (on a cluster: a shared
folder). Tables are created if absent, appended to by loads and dropped with
``DROP TABLE``; the catalog owns their files. A ``staging`` table holds the
current extract batch and a ``load_log`` table records every file a load has
finished. ``load_batches`` names the batches whose new rows are computed and
kept beside the tables, so an interrupted run can be completed with those rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.sources.tables import STAGING_SCHEMA, STAR_SCHEMAS, Star

# Drop order: the fact before the dimensions it refers to.
DROP_ORDER = ("flight", "flight_info", "airport", "passenger")

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("records", T.LongType()),
        T.StructField("staged", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("new_passengers", T.LongType()),
        T.StructField("new_airports", T.LongType()),
        T.StructField("new_flight_infos", T.LongType()),
        T.StructField("new_flights", T.LongType()),
        T.StructField("batch", T.StringType()),
    ]
)


LOAD_BATCHES_SCHEMA = "batch string, path string, quarantine string, state string"
KEY_STATE_SCHEMA = "table_name string, max_id bigint"

# Surrogate key column of each star table that has one.
SURROGATE_KEYS = {"airport": "airport_id", "flight_info": "flight_info_id", "flight": "id"}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Star tables, staging and load log in one catalog database."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def _create(self, table: str, schema: T.StructType) -> None:
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) USING parquet OPTIONS (compression 'zstd')")

    # ------------------------------------------------------------ model lifecycle

    def create_model(self) -> None:
        """Create each star table that is absent; existing tables keep their rows."""
        for table, schema in STAR_SCHEMAS.items():
            self._create(table, schema)

    def drop_model(self) -> None:
        """Drop the fact table, then the dimensions, where present; staging stays.

        Key state, load log and kept batches go with the tables, so a recreated model numbers
        from 1 and takes every file anew.
        """
        for table in DROP_ORDER:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        for table in ("key_state", "load_log", "load_batches"):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def seed(self, star: Star) -> None:
        """Create the star tables holding the rows of ``star`` (for a new warehouse)."""
        self.create_model()
        for table, schema in STAR_SCHEMAS.items():
            self.append(table, star.table(table))

    # ------------------------------------------------------------ reads and writes

    def table(self, table: str) -> DataFrame:
        """Current rows of ``table``; files appended by other sessions (such as
        a streaming query's) are picked up by refreshing the listing first."""
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def star(self) -> Star:
        return Star(**{t: self.table(t) for t in STAR_SCHEMAS})

    def append(self, table: str, rows: DataFrame) -> None:
        """Append ``rows`` (by column name) to a star, staging or log table."""
        schema = {**STAR_SCHEMAS, "staging": STAGING_SCHEMA, "load_log": LOAD_LOG_SCHEMA}[table]
        rows.select(*[rows[f.name].cast(f.dataType) for f in schema.fields]).write.insertInto(self.name(table))

    def replace_table(self, table: str, rows: DataFrame) -> None:
        """Put ``rows`` in place of a star table's rows.

        They are written in full before anything changes. The earlier version
        stays as ``<table>_before_<number>``, for its owner to drop. If a run stops
        between the two renames, the next call for the table completes them.
        """
        self._finish_replacement(table)
        made = f"{table}_made_{uuid.uuid4().hex[:12]}"
        self._create(made, STAR_SCHEMAS[table])
        rows.select(*[rows[f.name].cast(f.dataType) for f in STAR_SCHEMAS[table].fields]).write.insertInto(self.name(made))
        self._rename(made, f"{table}_next")
        self._finish_replacement(table)

    def _finish_replacement(self, table: str) -> None:
        if self.exists(f"{table}_next"):
            if self.exists(table):
                self._rename(table, f"{table}_before_{uuid.uuid4().hex[:12]}")
            self._rename(f"{table}_next", table)

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(new_name)}")

    def replace_staging(self, rows: DataFrame) -> None:
        """Replace the staging table with ``rows``."""
        self._create("staging", STAGING_SCHEMA)
        rows.select(*[rows[f.name].cast(f.dataType) for f in STAGING_SCHEMA.fields]).write.insertInto(
            self.name("staging"), overwrite=True
        )

    def truncate_staging(self) -> None:
        if self.exists("staging"):
            self.spark.sql(f"TRUNCATE TABLE {self.name('staging')}")

    # ------------------------------------------------------------ surrogate keys

    def key_highs(self) -> dict[str, int]:
        """Largest surrogate key issued per star table.

        Kept in a small ``key_state`` table so a load does not scan the key
        column of a large table; a table without state is scanned once.
        Keys are reserved before rows are appended, so a crash can leave a
        gap but never reuse a key.
        """
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name('key_state')} ({KEY_STATE_SCHEMA}) USING parquet")
        state = dict(
            self.table("key_state").groupBy("table_name").agg(F.max("max_id")).collect()
        )
        highs = {}
        for table, key in SURROGATE_KEYS.items():
            if table in state:
                highs[table] = int(state[table])
            else:
                value = self.table(table).agg(F.max(key)).first()[0]
                highs[table] = int(value) if value is not None else 0
        return highs

    def reserve_keys(self, highs: DataFrame) -> None:
        """Record ``(table_name, max_id)`` rows: keys up to max_id are taken."""
        highs.select("table_name", "max_id").write.insertInto(self.name("key_state"))

    def load_log(self) -> DataFrame:
        self._create("load_log", LOAD_LOG_SCHEMA)
        return self.table("load_log")

    def log_files(self, audit: DataFrame) -> None:
        self._create("load_log", LOAD_LOG_SCHEMA)
        self.append("load_log", audit)

    # ------------------------------------------------------------ kept batches

    def load_batches(self) -> DataFrame:
        """One row per state (``planned``, then ``loaded``) that a batch reached."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name('load_batches')} ({LOAD_BATCHES_SCHEMA}) USING parquet")
        return self.table("load_batches")

    def note_batch(self, batch: str, path: str, quarantine: str | None, state: str) -> None:
        self.load_batches()
        row = self.spark.createDataFrame([(batch, path, quarantine, state)], LOAD_BATCHES_SCHEMA)
        row.coalesce(1).write.insertInto(self.name("load_batches"))

    # ------------------------------------------------------------ text report

    def write_report(self, lines: DataFrame, append: bool = False) -> None:
        """Store report lines as text, one file per section.

        ``lines`` holds ``section``, ``line_no`` and ``line``. A new report
        replaces the earlier one. With ``append`` the lines become one further
        section after the last. Section folders sort in report order. Line
        breaks within a line are written as blanks.
        """
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name('report')} (line string, section string) "
            "USING text PARTITIONED BY (section)"
        )
        if append:
            last = self.table("report").agg(F.max(F.col("section").cast("int"))).first()[0]
            lines = lines.withColumn("section", F.lit(0 if last is None else last + 1))
        ordered = lines.select(
            F.translate("line", "\r\n", "  ").alias("line"),
            F.format_string("%06d", F.col("section")).alias("section"),
            "line_no",
        )
        ordered = ordered.repartition(1).sortWithinPartitions("section", "line_no").select("line", "section")
        ordered.write.insertInto(self.name("report"), overwrite=not append)
