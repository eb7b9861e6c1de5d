"""Release history backfill: drift of every consecutive release pair.

Where the run compares one review release with one baseline, the backfill
walks each dataset's whole release history, so trends and past jumps can be
reviewed. It reuses the run's machinery: the pairs become a work list and a
single aggregation per source measures every snapshot involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from releasegate.functions.manifest import manifest_suffix, with_manifest_names
from releasegate.operators.checks import release_deltas
from releasegate.plans.profiles import SHIPPED, VOLUME, Profile
from releasegate.plans.run import QaInputs, ReleaseQa
from releasegate.operators.releases import dataset_profiles


def release_calendar(history: DataFrame) -> DataFrame:
    """A database's releases: distinct non-NULL manifest suffixes, each dated
    by the latest non-NULL start time of the runs giving it; undated
    releases are left out. ``release_order`` counts from 1, ties by suffix."""
    named = with_manifest_names(history.select("database", "run_start_time", "table_info"))
    suffixes = named.select(
        "database", "run_start_time", manifest_suffix("table_info", F.col("names")).alias("release")
    ).filter(F.col("release").isNotNull())
    dated = suffixes.groupBy("database", "release").agg(F.max("run_start_time").alias("released_at"))
    dated = dated.filter(F.col("released_at").isNotNull())
    w = Window.partitionBy("database").orderBy("released_at", "release")
    return dated.withColumn("release_order", F.row_number().over(w)).withColumn(
        "previous_release", F.lag("release").over(w)
    )


class ReleaseBackfill(ReleaseQa):
    """A run whose work list is every consecutive release pair of every
    registry dataset with a known profile, volume check only."""

    def __init__(self, inputs: QaInputs, profiles: dict[str, Profile] | None = None):
        super().__init__(inputs, force=True, profiles=profiles)

    @property
    def pairs(self) -> DataFrame:
        known = list((self.profiles or SHIPPED).keys())
        datasets = dataset_profiles(self.inputs.registry, self.profiles).filter(F.col("profile").isin(known))
        calendar = release_calendar(self.inputs.history.runs).filter(F.col("previous_release").isNotNull())
        return datasets.join(calendar, "database").select(
            "database", "schema", "profile",
            F.col("release").alias("review_release"),
            F.col("previous_release").alias("baseline_release"),
        )

    @property
    def ready(self) -> DataFrame:
        return self.pairs.select(
            "database", "schema", "profile",
            F.col("review_release").alias("review_suffix"),
            F.col("baseline_release").alias("baseline_suffix"),
        )

    @property
    def work(self) -> DataFrame:
        checks = self.assignments.filter((F.col("check") == F.lit(VOLUME)) & F.col("error").isNull()).select(
            "database", "schema", "spec_profile", "check", "table_name", "optional"
        ).distinct()
        pairs = self.pairs
        sides = F.array(
            F.struct(F.lit("review").alias("side"), F.col("review_release").alias("suffix")),
            F.struct(F.lit("baseline").alias("side"), F.col("baseline_release").alias("suffix")),
        )
        return checks.join(pairs, ["database", "schema"]).select(
            "database", "schema", "profile", "spec_profile", "check", "table_name", "optional",
            F.col("review_release").alias("review_suffix"),
            F.col("baseline_release").alias("baseline_suffix"),
            F.explode(sides).alias("s"),
        ).select("*", "s.side", "s.suffix").drop("s")

    def deltas(self) -> DataFrame:
        """Volume deltas of every consecutive pair, tagged with the pair."""
        tables = self.work.select(
            "database", "schema", "table_name", "review_suffix", "baseline_suffix"
        ).distinct()
        pairs = tables.withColumn("review_release", F.col("review_suffix")).withColumn(
            "baseline_release", F.col("baseline_suffix")
        )
        out = release_deltas(pairs, self.metrics, extra=("review_release", "baseline_release"))
        return out.orderBy("database", "schema", "review_release", "table_name", "version")


def release_drift_trend(deltas: DataFrame, threshold: float = 2) -> DataFrame:
    """Per dataset and table, a summary of its backfilled drift: how many
    release pairs were compared, the largest absolute row and patient drift
    and the release where the row drift peaked, and how many pairs drifted
    beyond ``threshold`` (the alerting rule of a run)."""
    new = deltas.filter(F.col("version") == F.lit("new"))
    peak = F.max_by(F.col("review_release"), F.struct(F.abs("row_delta_pct"), F.col("review_release")))
    return new.groupBy("database", "schema", "table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("release_pairs"),
        F.max(F.abs("row_delta_pct")).alias("max_abs_row_delta_pct"),
        F.when(F.max(F.abs("row_delta_pct")).isNotNull(), peak).alias("peak_row_release"),
        F.max(F.abs("patient_delta_pct")).alias("max_abs_patient_delta_pct"),
        F.count(F.when(F.abs("row_delta_pct") > F.lit(float(threshold)), 1)).cast("bigint").alias("row_alert_pairs"),
        F.count(F.when(F.abs("patient_delta_pct") > F.lit(float(threshold)), 1)).cast("bigint").alias("patient_alert_pairs"),
    )
