"""Session helpers: the shared scratch folder for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be configured, because every executor has to
    reach it. In local mode an unset folder is replaced by a fresh temporary
    one, so that laptops and tests work without setup.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starflow-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the scratch folder for one job run."""
    return f"{scratch_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


# Per thread: the paths written so far within each open temporary_stages block.
_open_blocks = threading.local()


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, what ``materialize`` wrote within it.

    Read or store every result inside the block; DataFrames made there cannot be
    read afterwards.
    """
    written: list[str] = []
    _open_blocks.stages = [*getattr(_open_blocks, "stages", []), written]
    try:
        yield
    finally:
        _open_blocks.stages = _open_blocks.stages[:-1]
        for path in written:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as parquet to a new scratch folder and return it read back.

    This cuts the lineage, fixes non-deterministic steps (sampling, ids) and
    survives lost executors, unlike a cache. Unlike ``checkpoint()`` it
    computes ``df`` once: an RDD checkpoint runs one job to count and another
    that recomputes the rows to write them.
    """
    spark = df.sparkSession
    path = run_dir(spark, "stage")
    if getattr(_open_blocks, "stages", None):
        _open_blocks.stages[-1].append(path)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
