"""Which alerts of a release are new, still open or gone since the one before."""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from releasegate.operators import alerts as A
from releasegate.plans.backfill import ReleaseBackfill, release_calendar
from releasegate.plans.run import QaInputs, ReleaseQa
from releasegate.session import materialize

DATASET = ["database", "schema"]
PAIR = ["review_release", "baseline_release"]
# Joins a schema and a release to one name; neither holds it.
JOINT = "\x1f"


class PairChecks(ReleaseQa):
    """All checks over every consecutive release pair of every dataset."""

    def __init__(self, backfill: ReleaseBackfill):
        super().__init__(backfill.inputs, backfill.checked_at, force=True, profiles=backfill.profiles)
        self.pairs = materialize(backfill.pairs)
        self.ready = self.pairs.select(*DATASET, "profile", F.col("review_release").alias("review_suffix"), F.col("baseline_release").alias("baseline_suffix"))
        self.assignments = materialize(self.assignments.distinct())

    def by_pair(self) -> ReleaseQa:
        """The same checks with a dataset for each pair, so that results of different
        pairs stay apart. Nothing is measured again."""
        named = F.concat_ws(JOINT, "schema", "review_suffix")
        work, part = self.work.withColumn("own_schema", F.col("schema")).withColumn("schema", named), copy(self)
        uses = work.select("table_name", "database", "own_schema", "schema", F.col("suffix").alias("release")).distinct()
        part.metrics = materialize(self.metrics.withColumnRenamed("schema", "own_schema").join(uses, ["table_name", "database", "own_schema", "release"]).drop("own_schema"))
        part.work, part.ready = work.drop("own_schema"), self.ready.withColumn("schema", named)
        return part


def pair_alerts(inputs: QaInputs) -> DataFrame:
    """The alerts that every consecutive release pair would raise under review."""
    checks = PairChecks(ReleaseBackfill(inputs))
    apart = checks.by_pair()
    when = apart.checked_at
    deltas = materialize(apart.release_deltas)
    raised = A.all_alerts(
        A.stale_alerts(A.freshness_buckets(apart.freshness_report, apart.declared_buckets()), when),
        A.duplicate_alerts(A.duplicate_metrics(apart.duplicate_report, apart.declared_tables()), when, apart.duplicate_threshold),
        A.row_delta_alerts(deltas, when, apart.drift_threshold),
        A.patient_delta_alerts(deltas, when, apart.drift_threshold),
    )
    parts = F.split("schema", JOINT)
    return raised.select("database", F.get(parts, F.lit(0)).alias("schema"), F.get(parts, F.lit(1)).alias("review_release"), "alert_type", "message")


def alert_history(alerts: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row for each alert at every release pair that raises it, and at the pair after
    the last of an unbroken run, where it is ``gone``.

    ``pairs`` numbers each dataset's release pairs from 1 in ``pair``.
    """
    placed = alerts.join(pairs, [*DATASET, "review_release"])
    in_order = Window.partitionBy(*DATASET, "alert_type").orderBy("pair")
    runs = placed.withColumn("run", F.col("pair") - F.row_number().over(in_order))
    within = Window.partitionBy(*DATASET, "alert_type", "run")
    known = runs.withColumn("first", F.min("pair").over(within)).withColumn("last", F.max("pair").over(within)).withColumn("open_since", F.min_by("review_release", "pair").over(within))
    state = F.when(F.col("pair") == F.col("first"), F.lit("new")).otherwise(F.lit("open"))
    raised = known.select(*DATASET, *PAIR, "alert_type", state.alias("state"), "open_since", "message")
    ended = known.filter(F.col("pair") == F.col("last")).select(*DATASET, (F.col("pair") + 1).alias("pair"), "alert_type", F.lit("gone").alias("state"), "open_since")
    return raised.unionByName(ended.join(pairs, [*DATASET, "pair"]).drop("pair"), allowMissingColumns=True)


def numbered_pairs(inputs: QaInputs) -> DataFrame:
    """Every dataset's consecutive release pairs, numbered in their order."""
    order = release_calendar(inputs.history.runs).select("database", F.col("release").alias("review_release"), (F.col("release_order") - 1).alias("pair"))
    return materialize(ReleaseBackfill(inputs).pairs.join(order, ["database", "review_release"]).select(*DATASET, *PAIR, "pair"))
