"""Manifest coverage: does every snapshot a run's manifest names hold rows?

A run's manifest lists the tables it produced (``PHARMACY_EVENTS_20250509``
is table ``PHARMACY_EVENTS`` at release ``20250509``). Before a release is
reviewed, every profile table the manifest names should exist for each
schema of the database. This joins the manifests against the snapshot
inventory: the distinct snapshot keys of every source, found with one
map-side-combined aggregation per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasegate.operators.releases import table_suffixes
from releasegate.plans.profiles import SHIPPED, Profile
from releasegate.plans.snapshots import union_all
from releasegate.sources.snapshots import SNAPSHOT_KEY, SnapshotStore


def snapshot_inventory(store: SnapshotStore, tables: list[str]) -> DataFrame:
    """Distinct snapshot keys (table_name, database, schema, release) with rows."""
    frames = [f.select(*SNAPSHOT_KEY) for f in (store.frame(t) for t in tables) if f is not None]
    return union_all(frames).distinct()


def manifest_coverage(
    registry: DataFrame,
    history: DataFrame,
    store: SnapshotStore,
    profiles: dict[str, Profile] | None = None,
) -> DataFrame:
    """For every run, every profile table its manifest names and every
    registry schema of its database: whether that snapshot has rows."""
    known = sorted({t.name for p in (profiles or SHIPPED).values() for t in p.tables})
    names = table_suffixes(history).filter(F.col("suffix").isNotNull())
    split = names.select(
        "database",
        "cohort_id",
        "position",
        F.expr("substring(table_name, 1, length(table_name) - length(suffix) - 1)").alias("table_name"),
        F.col("suffix").alias("release"),
    ).filter(F.col("table_name").isin(known))
    schemas = registry.select(F.col("Database").alias("database"), F.col("Schema").alias("schema")).distinct()
    expected = split.join(schemas, "database")
    present = snapshot_inventory(store, known).withColumn("present", F.lit(True))
    return expected.join(present, list(SNAPSHOT_KEY), "left").select(
        "database",
        "schema",
        "cohort_id",
        "position",
        "table_name",
        "release",
        F.coalesce(F.col("present"), F.lit(False)).alias("present"),
    )
