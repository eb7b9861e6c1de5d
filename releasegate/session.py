"""Session helpers: materialising small shared results and checked broadcasts."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest control table (registry, work list) shipped to every executor.
BROADCAST_ROW_LIMIT = 200_000
# What Spark raises when a plan or a job fails.
SPARK_FAILURES = (CapturedException, Py4JJavaError)


# Conditions and exceptions that tell of data that can't be read.
UNREADABLE = re.compile(
    r"FAILED_READ_FILE|CANNOT_READ_FILE|CANNOT_MERGE_SCHEMAS|PATH_NOT_FOUND|TABLE_OR_VIEW_NOT_FOUND|UNABLE_TO_INFER_SCHEMA"
    r"|FileNotFoundException|is not a Parquet file|Could not read footer|ParquetDecodingException"
)


def is_unreadable(exc: Exception) -> bool:
    """Whether a failure tells of unreadable data, which concerns its datasets
    only. Others, such as lost executors or a full disk, concern the whole run."""
    return bool(UNREADABLE.search(str(exc)))


def union_all(frames: list[DataFrame], fill: bool = False) -> DataFrame:
    """Union by column name; with ``fill``, columns that a frame lacks are NULL.
    Frames are joined pairwise, so that each is analysed a few times only."""
    while len(frames) > 1:
        pairs = zip(frames[::2], frames[1::2])
        frames = [a.unionByName(b, allowMissingColumns=fill) for a, b in pairs] + frames[len(frames) // 2 * 2 :]
    return frames[0]


def first_line(exc: Exception) -> str:
    """The first line of a failure's text, for reports."""
    text = str(exc).strip().splitlines()
    return text[0] if text else type(exc).__name__


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small shared result once and cut its lineage.

    Uses a reliable checkpoint in the cluster's checkpoint folder, so a lost
    executor does not force the upstream scans to run again; without a
    checkpoint folder the result is persisted, which Spark recomputes from
    lineage if blocks are lost.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    persisted = df.persist()
    persisted.count()
    return persisted


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting the rows; above ``limit`` the
    frame is returned as is and Spark shuffles both sides instead."""
    return F.broadcast(df) if df.count() <= limit else df
