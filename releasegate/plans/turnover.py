"""Patients kept, gained and lost between any two releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasegate.plans.snapshots import patient_measure_rows
from releasegate.session import union_all
from releasegate.sources.snapshots import SNAPSHOT_KEY, SnapshotStore

# A summary holds up to 2^15 hashed patients, 256 KB. It is exact up to that many;
# beyond, estimates have a standard error of 0.6% of the patients of both releases.
LG_ENTRIES = 15


def patient_summaries(store: SnapshotStore, registry: DataFrame) -> DataFrame:
    """One small summary of the patients of every snapshot, to be kept between runs.

    Patients are ids, or pairs of tokens, as the dataset's profile has them. Summaries
    are merged before they are shuffled, so no patient leaves its task.
    """
    kinds = [patient_measure_rows(store, registry, tokens) for tokens in (False, True)]
    rows = union_all([rows for rows in kinds if rows is not None])
    patient = F.when(F.col("patient").isNotNull(), F.to_json("patient"))
    return rows.groupBy(*SNAPSHOT_KEY).agg(F.theta_sketch_agg(patient, LG_ENTRIES).alias("patients"))


def patient_turnover(summaries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Patients kept, gained and lost for every pair of releases of a dataset's table.

    Only the saved ``summaries`` are read. ``calendar`` orders each database's
    releases; releases that it lacks are left out.
    """
    placed = summaries.join(calendar.select("database", "release", "release_order"), ["database", "release"])
    later = placed.select("table_name", "database", "schema", F.col("release").alias("later_release"), F.col("release_order").alias("later_order"), F.col("patients").alias("later"))
    pairs = placed.join(later, ["table_name", "database", "schema"]).filter(F.col("release_order") < F.col("later_order"))

    def estimate(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return pairs.select(
        "table_name", "database", "schema", F.col("release").alias("earlier_release"), "later_release",
        estimate(F.theta_intersection("patients", "later")).alias("kept"), estimate(F.theta_difference("later", "patients")).alias("gained"),
        estimate(F.theta_difference("patients", "later")).alias("lost"),
    )
