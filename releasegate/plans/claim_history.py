"""One history in place of many full releases.

Releases are mostly cumulative: most claims of one are in the next. The history holds
each content once for every unbroken run of releases in which it occurs equally often,
and can give back any release exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from releasegate.session import broadcast_if_small, materialize
from releasegate.sources.snapshots import SNAPSHOT_KEY

DATASET = ["database", "schema"]
RUN = ["first_release", "last_release", "first_place", "last_place"]


def release_places(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """The releases that ``rows`` holds of each dataset, with their ``place`` from 1:
    in the order of ``calendar``, then by name those that it lacks."""
    held = rows.select(*DATASET, "release").distinct().join(calendar.select("database", "release", "release_order"), ["database", "release"], "left")
    in_order = Window.partitionBy(*DATASET).orderBy(F.col("release_order").asc_nulls_last(), "release")
    return materialize(held.select(*DATASET, "release", F.row_number().over(in_order).alias("place")))


def claim_history(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The history of one table, from all its snapshots.

    One row for each dataset, content (all columns but the tags; NULLs equal each
    other, as do NaNs) and longest run of releases that hold it ``row_count`` times
    each. Content that vanishes and returns, or changes its count, starts a new row.
    Equal rows are counted before they are shuffled.
    """
    own = [c for c in rows.columns if c not in SNAPSHOT_KEY]
    counts = rows.join(broadcast_if_small(places), [*DATASET, "release"]).groupBy(*DATASET, *own, "place", "release").agg(F.count("*").alias("row_count"))
    in_order = Window.partitionBy(*DATASET, *own).orderBy("place")
    # Within a run both grow by one; a changed count starts anew.
    changed = F.coalesce((F.lag("place").over(in_order) + 1 != F.col("place")) | (F.lag("row_count").over(in_order) != F.col("row_count")), F.lit(True))
    runs = counts.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(in_order))
    return runs.groupBy(*DATASET, *own, "run", "row_count").agg(
        F.min_by("release", "place").alias("first_release"), F.max_by("release", "place").alias("last_release"),
        F.min("place").alias("first_place"), F.max("place").alias("last_place"),
    ).select(*DATASET, *own, "row_count", *RUN)


def restore_release(history: DataFrame, places: DataFrame, database: str, schema: str, release: str) -> DataFrame:
    """The rows of one release as they were delivered, repeated ones included."""
    dataset = (F.col("database") == F.lit(database)) & (F.col("schema") == F.lit(schema))
    place = places.filter(dataset & (F.col("release") == F.lit(release))).first()
    if place is None:
        raise LookupError(f"no release {release} of {database}.{schema}")
    held = history.filter(dataset & F.lit(place["place"]).between(F.col("first_place"), F.col("last_place")))
    own = [c for c in history.columns if c not in (*DATASET, "row_count", *RUN)]
    return held.select(*own, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("row_count"))).alias("copy")).drop("copy")
