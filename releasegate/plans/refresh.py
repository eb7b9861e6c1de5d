"""Measures of all snapshots, kept between runs and brought up to date by measuring only
what is new or was delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasegate.operators.checks import METRIC_SCHEMA, fused_metrics
from releasegate.operators.releases import dataset_profiles
from releasegate.plans.snapshots import all_measure_rows
from releasegate.session import broadcast_if_small, materialize
from releasegate.sources.snapshots import SNAPSHOT_KEY, SnapshotStore

FILES = "path string, modificationTime timestamp, length long, content binary, database string, schema string, table string"


def snapshot_versions(spark: SparkSession, root: str, registry: DataFrame) -> DataFrame:
    """Every snapshot stored under ``root`` (see :meth:`SnapshotStore.release_tables`)
    with a ``version`` that changes when its files or its dataset's profile do. Files are
    listed, not opened."""
    files = spark.read.format("binaryFile").schema(FILES).option("basePath", root).option("pathGlobFilter", "*.parquet").load(f"{root.rstrip('/')}/database=*")
    listed = files.groupBy("database", "schema", "table").agg(F.sort_array(F.collect_list(F.struct("path", "length", "modificationTime"))).alias("files"))
    profiled = listed.join(dataset_profiles(registry), ["database", "schema"], "left")
    return profiled.select(
        F.regexp_replace("table", "_[^_]*$", "").alias("table_name"), "database", "schema", F.substring_index("table", "_", -1).alias("release"),
        F.sha2(F.to_json(F.struct("files", "profile")), 256).alias("version"),
    )


def refresh_metrics(spark: SparkSession, root: str, registry: DataFrame, kept: DataFrame | None, run: int) -> DataFrame:
    """The measures of every snapshot now under ``root``, to be kept for the next run.

    ``kept`` is the result of the run before, if any. Snapshots that are new or have
    another version than then are measured, in one aggregation, and marked with this
    ``run`` in ``measured_in``; no file of another snapshot is opened. Measures of
    snapshots that are gone are dropped.
    """
    key = list(SNAPSHOT_KEY)
    versions = materialize(snapshot_versions(spark, root, registry))
    if kept is None:
        kept = spark.createDataFrame([], f"{METRIC_SCHEMA}, measured_in int, version string")
    current = kept.join(versions, [*key, "version"], "left_semi")
    changed = versions.join(current, [*key, "version"], "left_anti")
    # Numbered before they are stored, so that every use sees the same numbers.
    changed = materialize(changed.withColumn("snapshot", F.monotonically_increasing_id()))
    if changed.isEmpty():
        return current
    rows, split = all_measure_rows(SnapshotStore.release_tables(spark, root).only(changed), registry)
    numbered = rows.join(broadcast_if_small(changed.select(*key, "snapshot")), key)
    measured = fused_metrics(numbered, merge=split, by=("snapshot",)).join(changed, "snapshot").drop("snapshot")
    return current.unionByName(measured.withColumn("measured_in", F.lit(run)))
