"""The release-QA run: gate the registry, check ready releases, report.

:class:`ReleaseQa` builds every result of one run from three inputs (the
registry, the run history and the snapshot tables). Small control results
(gate decisions, the work list, the per-snapshot metrics) are materialised
once and shared by all reports, so each source table is scanned once per
run: a single aggregation measures row counts, distinct patients, newest
dates and repeated keys of every snapshot the run needs.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from releasegate.functions.dates import first_present_date
from releasegate.operators import alerts as A
from releasegate.operators.checks import (
    KEY_TYPE,
    PATIENT_TYPE,
    MeasureSpec,
    fused_metrics,
    key_tuple,
    measure_rows,
    patient_tuple,
    release_deltas,
)
from releasegate.operators.releases import (
    ERROR_SUFFIX,
    READY,
    SKIPPED_RELEASED,
    check_assignments,
    check_catalog,
    gate_details,
    pending_datasets,
)
from releasegate.plans.file_checks import run_check_queries
from releasegate.plans.profiles import (
    DUPLICATES,
    FRESHNESS,
    SHIPPED,
    VOLUME,
    Profile,
    duplicate_prefixes,
)
from releasegate.plans.reports import QA_ERROR, QA_EXECUTED, owner_digest, update_registry
from releasegate.plans.snapshots import available, existing, union_all, wanted_rows
from releasegate.session import SPARK_FAILURES, first_line, is_unreadable, materialize
from releasegate.sources.history import RunHistory, read_run_history, stored_history
from releasegate.sources.registry import read_registry
from releasegate.sources.snapshots import EVENT_SOURCES, SNAPSHOT_KEY, SnapshotStore, source_of


FRESHNESS_COLUMNS = ("database", "schema", "test", "result")
DELTA_COLUMNS = (
    "database", "schema", "table_name", "version", "row_count", "row_delta", "row_delta_pct",
    "patient_count", "patient_delta", "patient_delta_pct",
)

# The checks a snapshot can be read for.
CHECKS = (FRESHNESS, DUPLICATES, VOLUME)
# The check of a team's own query.
FILE_CHECK = "qa_query"
# Datasets of an unreadable source that are measured at the same time.
RETRIES_AT_ONCE = 8
# What a run knows before it chooses the snapshots to read.
BEFORE_WORK = ("pending", "gate", "ready", "catalog", "assignments", "prefixes")


@dataclass(frozen=True)
class QaInputs:
    """The three inputs of a run."""

    registry: DataFrame
    history: RunHistory
    store: SnapshotStore

    @classmethod
    def from_directory(
        cls, spark: SparkSession, directory: str, registry_path: str | None = None
    ) -> QaInputs:
        """Inputs stored as Parquet tables in one folder: ``qa_registry``,
        ``cohort_runs`` and the snapshot sources. ``registry_path`` replaces
        the registry (a CSV file or folder, or Parquet)."""
        base = directory.rstrip("/")
        registry = read_registry(spark, registry_path or f"{base}/qa_registry.parquet")
        history = read_run_history(spark, registry, runs=lambda: spark.read.parquet(f"{base}/cohort_runs.parquet"))
        return cls(registry, history, SnapshotStore.parquet(spark, base))

    @classmethod
    def from_release_tables(
        cls, spark: SparkSession, directory: str, registry_path: str | None = None
    ) -> QaInputs:
        """Inputs of a warehouse that keeps each release as a table of its own
        (``tables/``, see :meth:`SnapshotStore.release_tables`) and each
        database's run history separately (``history/database=<database>/``).
        The registry is ``qa_registry.parquet`` unless ``registry_path`` is given."""
        base = directory.rstrip("/")
        registry = read_registry(spark, registry_path or f"{base}/qa_registry.parquet")
        history = read_run_history(spark, registry, history_of=stored_history(spark, f"{base}/history"))
        return cls(registry, history, SnapshotStore.release_tables(spark, f"{base}/tables"))


def duplicate_columns(prefixes: tuple[str, ...]) -> list[tuple[str, str]]:
    out = []
    for p in prefixes:
        out += [(f"{p}_duplicate_rows", "bigint"), (f"{p}_total_rows", "bigint"),
                (f"{p}_duplicate_percentage", "double")]
    return out


class ReleaseQa:
    """One release-QA run over all registry datasets.

    ``checked_at`` is the run's single timestamp; ``force`` rechecks datasets
    already marked QA done; thresholds are strict and apply to percentages
    rounded to two places. ``profiles`` maps profile names to
    :class:`~releasegate.plans.profiles.Profile`; ``default_profile`` fills
    the checks an unknown profile lacks. ``check_queries`` are a team's own
    queries (see :mod:`releasegate.plans.file_checks`), run besides on every
    ready dataset; with them a dataset needs no declared profile.
    """

    def __init__(
        self,
        inputs: QaInputs,
        checked_at: dt.datetime | None = None,
        force: bool = False,
        profiles: dict[str, Profile] | None = None,
        default_profile: str | None = None,
        duplicate_threshold: float = 0,
        drift_threshold: float = 2,
        check_queries: dict[str, str] | None = None,
    ):
        self.inputs = inputs
        self.spark = inputs.registry.sparkSession
        self.checked_at = checked_at or dt.datetime.now().replace(microsecond=0)
        self.force = force
        self.profiles = dict(profiles or SHIPPED)
        self.default_profile = default_profile
        self.duplicate_threshold = duplicate_threshold
        self.drift_threshold = drift_threshold
        self.check_queries = check_queries
        self.focus = F.lit(True)

    # ----------------------------------------------------------- gate

    @cached_property
    def pending(self) -> DataFrame:
        """Registry rows this run gates."""
        return pending_datasets(self.inputs.registry, self.force)

    @cached_property
    def gate(self) -> DataFrame:
        """Gate decision, releases, provenance and profile per pending dataset."""
        decided = gate_details(
            self.pending, self.inputs.history.runs, self.inputs.history.errors, self.profiles
        )
        return materialize(decided)

    @cached_property
    def ready(self) -> DataFrame:
        return self.gate.filter(F.col("outcome") == F.lit(READY))

    @cached_property
    def catalog(self) -> DataFrame:
        return F.broadcast(check_catalog(self.spark, self.profiles))

    @cached_property
    def assignments(self) -> DataFrame:
        """Checks and tables per ready dataset, with the spec's profile."""
        return materialize(check_assignments(self.ready, self.profiles, self.default_profile))

    @cached_property
    def store(self) -> SnapshotStore:
        """The snapshots that the run reads."""
        return self.inputs.store.only(self.work.select("table_name", "database", "schema", F.col("suffix").alias("release")))

    @cached_property
    def _spec_of(self) -> dict[tuple[str, str], tuple]:
        """(spec profile, table) -> (table spec, measure spec, missing columns
        per check), from the declared profiles and the source schemas."""
        out = {}
        for p in self.profiles.values():
            for t in p.tables:
                columns = self.store.columns(t.name)
                spec = MeasureSpec(t.duplicate_key, t.patient_cols, t.date_cols)
                missing = {
                    c: tuple(col for col in t.required_columns(c) if col not in columns) if columns else ()
                    for c in t.checks()
                }
                out[(p.name, t.name)] = (t, available(spec, columns), missing)
        return out

    @cached_property
    def column_problems(self) -> DataFrame:
        """(spec_profile, table_name, check, column) for every required column
        absent from a table's source; found from schemas, before any scan."""
        rows = [
            (prof, table, check, col)
            for (prof, table), (_, _, missing) in self._spec_of.items()
            for check, cols in missing.items()
            for col in cols
        ]
        return self.spark.createDataFrame(
            rows, "spec_profile string, table_name string, check string, column string"
        )

    def only(self, check: str, profile: str | None = None) -> ReleaseQa:
        """The same run reduced to one check, and to the datasets of one
        profile if given: it reads and measures nothing else."""
        part = copy(self)
        for name in [k for k in vars(part) if isinstance(getattr(type(self), k, None), cached_property)]:
            if name not in BEFORE_WORK:
                delattr(part, name)
        part.focus = F.col("check") == F.lit(check)
        if profile is not None:
            part.focus &= F.col("profile") == F.lit(profile)
        return part

    @cached_property
    def work(self) -> DataFrame:
        """One row per (dataset, check, table, side) the run reads: freshness
        and volume read both releases, duplicates only the review release."""
        rows = self.assignments.filter(F.col("error").isNull()).filter(self.focus).join(
            self.ready.select("database", "schema", "review_suffix", "baseline_suffix"),
            ["database", "schema"],
        )
        sides = F.when(
            F.col("check") == F.lit(DUPLICATES),
            F.array(F.struct(F.lit("review").alias("side"), F.col("review_suffix").alias("suffix"))),
        ).otherwise(
            F.array(
                F.struct(F.lit("review").alias("side"), F.col("review_suffix").alias("suffix")),
                F.struct(F.lit("baseline").alias("side"), F.col("baseline_suffix").alias("suffix")),
            )
        )
        return rows.select(
            "database", "schema", "profile", "spec_profile", "check", "table_name", "optional",
            "review_suffix", "baseline_suffix", F.explode(sides).alias("s"),
        ).select("*", "s.side", "s.suffix").drop("s")

    # -------------------------------------------------------- metrics

    @cached_property
    def metrics(self) -> DataFrame:
        """Measures of every snapshot the run needs, computed once and
        checkpointed (see :meth:`metrics_plan`)."""
        return self._measured[0]

    @cached_property
    def read_failures(self) -> DataFrame:
        """(source, database, schema, error) for datasets whose rows in a source
        could not be read."""
        return self._measured[1]

    @cached_property
    def _measured(self) -> tuple[DataFrame, DataFrame]:
        """Run the fused aggregation; if data can't be read (a corrupt or
        vanished file), measure source by source, and a failing source dataset
        by dataset, so that only the checks of the datasets concerned become
        errors and everything else goes on."""
        parts, split = self._metric_sources()
        failures_schema = "source string, database string, schema string, error string"

        def measure(frames: list[DataFrame]) -> DataFrame:
            return fused_metrics(union_all(frames), merge=split)

        if not parts:
            return self.spark.createDataFrame([], _METRIC_SCHEMA), self.spark.createDataFrame([], failures_schema)
        try:
            whole = materialize(measure([f for fs in parts.values() for f in fs]))
            return whole, self.spark.createDataFrame([], failures_schema)
        except SPARK_FAILURES as exc:
            if not is_unreadable(exc):
                raise
        measured, failed = [], []
        for source, frames in sorted(parts.items()):
            try:
                measured.append(materialize(measure(frames)))
                continue
            except SPARK_FAILURES as exc:
                if not is_unreadable(exc):
                    raise
            concerned = self.work.filter(_source_column() == F.lit(source)).select("database", "schema").distinct()

            def alone(dataset: Row, source: str = source, frames: list[DataFrame] = frames) -> DataFrame | tuple:
                own = (F.col("database") == F.lit(dataset["database"])) & (F.col("schema") == F.lit(dataset["schema"]))
                try:
                    return materialize(measure([f.filter(own) for f in frames]))
                except SPARK_FAILURES as exc:
                    if not is_unreadable(exc):
                        raise
                    return source, *dataset, first_line(exc)

            with ThreadPoolExecutor(RETRIES_AT_ONCE) as pool:
                for result in pool.map(alone, concerned.collect()):
                    (measured if isinstance(result, DataFrame) else failed).append(result)
        metrics = union_all(measured) if measured else self.spark.createDataFrame([], _METRIC_SCHEMA)
        return metrics, self.spark.createDataFrame(failed, failures_schema)

    def metrics_plan(self) -> DataFrame:
        """The aggregation behind :attr:`metrics`: one scan per source, all
        feeding one three-level aggregation."""
        parts, split = self._metric_sources()
        if not parts:
            return self.spark.createDataFrame([], _METRIC_SCHEMA)
        return fused_metrics(union_all([f for fs in parts.values() for f in fs]), merge=split)

    def _metric_sources(self) -> tuple[dict[str, list[DataFrame]], bool]:
        """Measure rows of the needed snapshots, per source table.

        A snapshot is measured only for the checks that read it, each as the
        profile that prescribes the check declares it: a baseline, for
        instance, is never grouped by its duplicate key.
        """
        by_check = [F.max(F.when(F.col("check") == F.lit(c), F.col("spec_profile"))).alias(c) for c in CHECKS]
        needed = materialize(
            self.work.groupBy("table_name", "database", "schema", F.col("suffix").alias("release")).agg(*by_check)
        )
        by_source: dict[str, list[MeasureSpec]] = defaultdict(list)
        numbered = []
        # Few rows: one for each table and choice of profiles.
        for row in needed.select("table_name", *CHECKS).distinct().collect():
            table, source = row["table_name"], source_of(row["table_name"])[0]
            part = {c: self._spec_of[(row[c], table)][1] if row[c] else MeasureSpec() for c in CHECKS}
            spec = MeasureSpec(part[DUPLICATES].key_cols, part[VOLUME].patient_cols, part[FRESHNESS].date_cols)
            if spec not in by_source[source]:
                by_source[source].append(spec)
            numbered.append((table, *[row[c] for c in CHECKS], by_source[source].index(spec)))
        schema = ", ".join(f"{c} string" for c in ("table_name", *CHECKS)) + ", spec_id int"
        ids = self.spark.createDataFrame(numbered, schema).withColumnRenamed("table_name", "of_table")
        same = F.col("table_name") == F.col("of_table")
        for c in CHECKS:
            same &= needed[c].eqNullSafe(ids[c])
        wanted = needed.join(F.broadcast(ids), same).select(*SNAPSHOT_KEY, "spec_id")
        split = any(not s.fused() for specs in by_source.values() for s in specs)
        parts = {
            source: _spec_switch_rows(rows, by_source[source])
            for source, rows in wanted_rows(self.store, wanted).items()
        }
        return parts, split

    # -------------------------------------------------------- results

    def _blocked(self, check: str) -> DataFrame:
        """(database, schema, table_name) whose ``check`` cannot run for a
        missing column."""
        w = self.work.filter(F.col("check") == F.lit(check))
        return w.join(self.column_problems, ["spec_profile", "table_name", "check"], "left_semi").select(
            "database", "schema", "table_name"
        ).distinct()

    @cached_property
    def present(self) -> DataFrame:
        """The snapshots with rows among those the run reads. Only tag columns
        are read for this. Snapshots in a source that can't be read count as
        present; measuring them tells what is wrong."""
        needed = materialize(
            self.work.select("table_name", "database", "schema", F.col("suffix").alias("release")).distinct()
        )
        try:
            return materialize(existing(self.store, needed))
        except SPARK_FAILURES as exc:
            if not is_unreadable(exc):
                raise
        found = []
        for (source,) in needed.select(_source_column()).distinct().collect():
            part = needed.filter(_source_column() == F.lit(source))
            try:
                found.append(materialize(existing(self.store, part)))
            except SPARK_FAILURES as exc:
                if not is_unreadable(exc):
                    raise
                found.append(part)
        return union_all(found)

    @cached_property
    def check_errors(self) -> DataFrame:
        """Missing snapshots, missing required columns and checks that a
        dataset's profile lacks, one row each, found before anything is
        measured. Absent optional tables are skipped silently."""
        present = self.present
        w = self.work.withColumnRenamed("suffix", "release")
        missing_snapshot = (
            w.filter(~F.coalesce(F.col("optional"), F.lit(False)))
            .join(present, list(SNAPSHOT_KEY), "left_anti")
            .select(
                "database", "schema", F.col("table_name").alias("table"),
                F.col("release").alias("suffix"), "check",
                F.concat(F.lit("missing table "), F.col("table_name"), F.lit("_"), F.col("release")).alias("error"),
            )
        )
        optional_absent = w.filter(F.coalesce(F.col("optional"), F.lit(False))).join(
            present, list(SNAPSHOT_KEY), "left_anti"
        ).select("database", "schema", "table_name").distinct()
        missing_column = (
            w.join(self.column_problems, ["spec_profile", "table_name", "check"])
            .join(optional_absent, ["database", "schema", "table_name"], "left_anti")
            .select(
                "database", "schema", F.col("table_name").alias("table"),
                F.col("release").alias("suffix"), "check",
                F.concat(
                    F.lit("missing column "), F.col("column"), F.lit(" in "),
                    F.col("table_name"), F.lit("_"), F.col("release"),
                ).alias("error"),
            )
        )
        # A dataset without declared checks is checked by its own query alone.
        lacking = F.col("error").isNotNull() & F.lit(self.check_queries is None)
        without_table = self.assignments.filter(lacking).filter(self.focus).select(
            "database", "schema", F.lit(None).cast("string").alias("table"),
            F.lit(None).cast("string").alias("suffix"), "check", "error",
        )
        return missing_snapshot.unionByName(missing_column).distinct().unionByName(without_table)

    @cached_property
    def read_errors(self) -> DataFrame:
        """Snapshots that could not be read when they were measured."""
        w = self.work.withColumn("source", _source_column())
        return w.join(self.read_failures, ["source", "database", "schema"]).select(
            "database", "schema", F.col("table_name").alias("table"), "suffix", "check",
            F.concat(
                F.lit("failed to read "), F.col("table_name"), F.lit("_"), F.col("suffix"),
                F.lit(": "), self.read_failures["error"],
            ).alias("error"),
        ).distinct()

    @cached_property
    def freshness_report(self) -> DataFrame:
        """Labelled newest dates of each dated table, review and baseline."""
        w = self.work.filter(F.col("check") == F.lit(FRESHNESS)).join(
            self._blocked(FRESHNESS), ["database", "schema", "table_name"], "left_anti"
        )
        labels = self.catalog.filter(F.col("check") == F.lit(FRESHNESS)).select(
            F.col("profile").alias("spec_profile"), "table_name", "review_label", "baseline_label"
        )
        m = self.metrics.select(*SNAPSHOT_KEY, "max_date").withColumnRenamed("release", "suffix")
        joined = w.join(labels, ["spec_profile", "table_name"]).join(
            m, ["table_name", "database", "schema", "suffix"]
        )
        test = F.when(F.col("side") == F.lit("review"), F.col("review_label")).otherwise(F.col("baseline_label"))
        return joined.select(
            "database", "schema", test.alias("test"),
            F.date_format("max_date", "yyyy-MM-dd").alias("result"),
        )

    @cached_property
    def prefixes(self) -> tuple[str, ...]:
        return duplicate_prefixes(self.profiles)

    @cached_property
    def duplicate_report(self) -> DataFrame:
        """One wide row per ready dataset: per prefix, duplicate rows, total
        rows and percentage of the review snapshot. Prefixes that the dataset's
        profile does not check are NULL."""
        w = self.work.filter(F.col("check") == F.lit(DUPLICATES))
        prefix = self.catalog.filter(F.col("check") == F.lit(DUPLICATES)).select(
            F.col("profile").alias("spec_profile"), "table_name", "duplicate_prefix"
        )
        m = self.metrics.select(
            *SNAPSHOT_KEY, "duplicate_rows", F.col("row_count").alias("total_rows"), "duplicate_percentage"
        ).withColumnRenamed("release", "suffix")
        usable = m.join(self._blocked(DUPLICATES), ["database", "schema", "table_name"], "left_anti")
        long = w.join(prefix, ["spec_profile", "table_name"]).join(
            usable, ["table_name", "database", "schema", "suffix"], "left"
        )
        aggs = []
        for p in self.prefixes:
            hit = F.col("duplicate_prefix") == F.lit(p)
            aggs += [
                F.max(F.when(hit, F.col("duplicate_rows"))).cast("bigint").alias(f"{p}_duplicate_rows"),
                F.max(F.when(hit, F.col("total_rows"))).cast("bigint").alias(f"{p}_total_rows"),
                F.max(F.when(hit, F.col("duplicate_percentage"))).cast("double").alias(f"{p}_duplicate_percentage"),
            ]
        found = long.groupBy("database", "schema").agg(*aggs)
        return self.ready.select("database", "schema").distinct().join(found, ["database", "schema"], "left")

    @cached_property
    def release_deltas(self) -> DataFrame:
        """Row and patient change per volume-checked table, ordered."""
        pairs = (
            self.work.filter(F.col("check") == F.lit(VOLUME))
            .join(self._blocked(VOLUME), ["database", "schema", "table_name"], "left_anti")
            .select("database", "schema", "table_name", "review_suffix", "baseline_suffix")
            .distinct()
        )
        return release_deltas(pairs, self.metrics).orderBy("database", "schema", "table_name", "version")

    def suite(self, profile: str, check: str) -> DataFrame:
        """One built-in suite: a check's results for the ready datasets of one profile."""
        part = self.only(check, profile)
        if check == FRESHNESS:
            return part.freshness_report
        if check == VOLUME:
            return part.release_deltas
        own = {t.duplicate_prefix for t in self.profiles[profile].tables if t.duplicate_prefix}
        ordered = [p for p in self.prefixes if p in own]
        cols = ["database", "schema"] + [c for p in ordered for c, _ in duplicate_columns((p,))]
        of_profile = self.ready.filter(F.col("profile") == F.lit(profile)).select("database", "schema")
        return part.duplicate_report.join(of_profile, ["database", "schema"], "left_semi").select(*cols)

    @cached_property
    def file_results(self) -> DataFrame:
        """Results of the check queries kept as files, one or more for each ready
        dataset. ``alert_type`` is set where a change lies beyond the drift
        threshold; ``error`` says why a query ``failed``."""
        change = F.abs("row_delta_pct") > F.lit(float(self.drift_threshold))
        return run_check_queries(self.inputs.store, self.ready, self.check_queries or {}).select(
            "database", "schema", "table_name", "row_count", "row_delta_pct",
            F.when(change, F.concat("table_name", F.lit(" ROW DELTA"))).alias("alert_type"),
            F.col("error").isNotNull().alias("failed"), "error",
        )

    # -------------------------------------------------------- details

    @cached_property
    def provenance(self) -> DataFrame:
        """Per gated dataset: 'database.schema' and the compared manifests."""
        return self.gate.select(
            "database", "schema",
            F.concat_ws(".", "database", "schema").alias("tablename"),
            F.coalesce(F.col("review_tables"), F.lit("")).alias("qa_table"),
            F.coalesce(F.col("baseline_tables"), F.lit("")).alias("prev_table"),
        )

    @cached_property
    def detail_columns(self) -> list[tuple[str, str]]:
        return [
            ("database", "string"), ("schema", "string"), ("tablename", "string"),
            ("qa_table", "string"), ("prev_table", "string"), ("check", "string"),
            ("error", "string"), ("checked_at", "timestamp"), ("test", "string"),
            ("result", "string"), ("table_name", "string"), ("version", "string"),
            ("row_count", "bigint"), ("row_delta", "bigint"), ("row_delta_pct", "double"),
            ("patient_count", "bigint"), ("patient_delta", "bigint"), ("patient_delta_pct", "double"),
        ] + duplicate_columns(self.prefixes)

    def _as_details(self, df: DataFrame) -> DataFrame:
        present = set(df.columns)
        return df.select(*[
            (F.col(c) if c in present else F.lit(None)).cast(t).alias(c) for c, t in self.detail_columns
        ])

    @cached_property
    def detail_report(self) -> DataFrame:
        """Every result and error row of the run with its provenance."""
        ts = F.lit(self.checked_at).cast("timestamp")

        def checked(df: DataFrame, check: str) -> DataFrame:
            return df.withColumn("check", F.lit(check)).withColumn("error", F.lit(None).cast("string"))

        # Validated before the results below start the measuring.
        errors = materialize(self.check_errors).unionByName(self.read_errors).select("database", "schema", "check", "error")
        duplicates = self.duplicate_report
        if self.check_queries is not None:
            own = self.file_results.select(
                "database", "schema", "table_name", "row_count", "row_delta_pct", "error", F.lit(FILE_CHECK).alias("check"),
                F.when(~F.col("failed"), F.lit("new")).alias("version"),
            )
            errors = errors.unionByName(own, allowMissingColumns=True)
            declared = self.assignments.filter((F.col("check") == F.lit(DUPLICATES)) & F.col("error").isNull())
            duplicates = duplicates.join(declared.select("database", "schema"), ["database", "schema"], "left_semi")
        results = (
            checked(self.freshness_report, FRESHNESS)
            .unionByName(checked(duplicates, DUPLICATES), allowMissingColumns=True)
            .unionByName(checked(self.release_deltas, VOLUME), allowMissingColumns=True)
            .unionByName(errors, allowMissingColumns=True)
        )
        with_provenance = results.join(self.provenance, ["database", "schema"], "left").withColumn(
            "checked_at", ts
        )
        suffix_errors = self.gate.filter(F.col("outcome") == F.lit(ERROR_SUFFIX)).select(
            "database", "schema",
            F.concat_ws(".", "database", "schema").alias("tablename"),
            F.lit("").alias("qa_table"), F.lit("").alias("prev_table"),
            F.lit("N/A").alias("check"),
            F.concat(
                F.lit("Failed to derive suffixes: review "),
                F.coalesce(F.col("review_suffix"), F.lit("unresolved")),
                F.lit(", baseline "),
                F.coalesce(F.col("baseline_suffix"), F.lit("unresolved")),
            ).alias("error"),
            ts.alias("checked_at"),
        )
        stacked = self._as_details(with_provenance.unionByName(suffix_errors, allowMissingColumns=True))
        # Alerts, summary, digest and the written reports all read these rows.
        return materialize(stacked)

    def _results(self, check: str) -> DataFrame:
        return self.detail_report.filter(
            (F.col("check") == F.lit(check)) & F.col("error").isNull()
        )

    @cached_property
    def reported_freshness(self) -> DataFrame:
        """Freshness rows as the detail report holds them."""
        return self._results(FRESHNESS).select(*FRESHNESS_COLUMNS)

    @cached_property
    def reported_deltas(self) -> DataFrame:
        """Volume rows as the detail report holds them."""
        return self._results(VOLUME).select(*DELTA_COLUMNS)

    # --------------------------------------------------------- alerts

    @cached_property
    def freshness_buckets(self) -> DataFrame:
        declared = self.declared_buckets()
        return A.freshness_buckets(self.reported_freshness, declared)

    def declared_buckets(self) -> DataFrame | None:
        rows = []
        for p in self.profiles.values():
            for t in p.tables:
                if t.bucket and t.date_label:
                    rows += [(p.review_label(t.date_label), t.bucket), (p.baseline_label(t.date_label), t.bucket)]
        return self.spark.createDataFrame(rows, "test string, bucket string") if rows else None

    def declared_tables(self) -> DataFrame | None:
        rows = sorted({
            (f"{t.duplicate_prefix}_duplicate_percentage", t.alert_table)
            for p in self.profiles.values() for t in p.tables
            if t.alert_table and t.duplicate_prefix
        })
        return self.spark.createDataFrame(rows, "metric_column string, table_name string") if rows else None

    @cached_property
    def stale_alerts(self) -> DataFrame:
        return A.stale_alerts(self.freshness_buckets, self.checked_at)

    @cached_property
    def date_regressions(self) -> DataFrame:
        return A.date_regression_check(self.freshness_buckets)

    @cached_property
    def duplicate_metrics(self) -> DataFrame:
        return A.duplicate_metrics(self.detail_report, self.declared_tables())

    @cached_property
    def duplicate_alerts(self) -> DataFrame:
        return A.duplicate_alerts(self.duplicate_metrics, self.checked_at, self.duplicate_threshold)

    @cached_property
    def row_delta_alerts(self) -> DataFrame:
        reported = self.reported_deltas
        if self.check_queries is not None:
            reported = reported.unionByName(self._results(FILE_CHECK).select(*DELTA_COLUMNS))
        return A.row_delta_alerts(reported, self.checked_at, self.drift_threshold)

    @cached_property
    def patient_delta_alerts(self) -> DataFrame:
        return A.patient_delta_alerts(self.reported_deltas, self.checked_at, self.drift_threshold)

    @cached_property
    def error_alerts(self) -> DataFrame:
        """One alert for every dataset with failed checks."""
        return A.error_alerts(self.detail_report, self.checked_at)

    @cached_property
    def alerts(self) -> DataFrame:
        return A.all_alerts(
            self.stale_alerts, self.duplicate_alerts, self.row_delta_alerts, self.patient_delta_alerts
        )

    # -------------------------------------------------------- summary

    @cached_property
    def summary(self) -> DataFrame:
        """One outcome row per pending dataset."""
        erred = self.detail_report.filter(F.col("error").isNotNull()).select("database", "schema").distinct()
        erred = erred.withColumn("has_error", F.lit(True))
        counts = self.reported_deltas.groupBy("database", "schema").agg(
            F.sum(F.when(F.col("version") == "new", F.col("row_count"))).alias("new_rows"),
            F.sum(F.when(F.col("version") == "previous", F.col("row_count"))).alias("old_rows"),
        )
        g = self.gate.join(erred, ["database", "schema"], "left").join(counts, ["database", "schema"], "left")
        outcome = F.col("outcome")
        ready = outcome == F.lit(READY)
        status = (
            F.when(ready & F.coalesce(F.col("has_error"), F.lit(False)), F.lit(QA_ERROR))
            .when(ready, F.lit(QA_EXECUTED))
            .otherwise(outcome)
        )

        def cohort(c: str) -> Column:
            return F.concat(F.lit("cohort:"), F.col(c).cast("string"))

        review_table = (
            F.when(outcome == F.lit(SKIPPED_RELEASED), cohort("newest_cohort_id"))
            .when(outcome == F.lit(ERROR_SUFFIX), F.col("newest_tables"))
            .when(ready, F.col("review_tables"))
        )
        latest_table = (
            F.when(outcome == F.lit(SKIPPED_RELEASED), cohort("previous_cohort_id"))
            .when(outcome == F.lit(ERROR_SUFFIX), F.col("previous_tables"))
            .when(ready, F.col("baseline_tables"))
        )
        return g.select(
            "database", "schema",
            F.coalesce(review_table, F.lit("")).alias("review_table"),
            F.coalesce(latest_table, F.lit("")).alias("latest_table"),
            F.when(ready, F.coalesce(F.col("new_rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("review_row_count"),
            F.when(ready, F.coalesce(F.col("old_rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("latest_row_count"),
            status.alias("status"),
            F.lit(self.checked_at).cast("timestamp").alias("checked_at"),
        )

    @cached_property
    def registry_update(self) -> DataFrame:
        """The registry with this run's outcomes applied to Status."""
        return update_registry(self.inputs.registry, self.summary)

    def owner_digest(self, details_root: str = "details", alerts_root: str = "alerts") -> DataFrame:
        """One notification record per reported dataset with an owner."""
        return owner_digest(self.pending, self.detail_report, self.alerts, details_root, alerts_root)


def _source_column() -> Column:
    """Source table of a profile table name (see :func:`source_of`)."""
    out = F.when(F.col("table_name").startswith("PATIENT_"), F.lit("patient_records")).otherwise(
        F.lit("reference_records")
    )
    for table, source in sorted(EVENT_SOURCES.items()):
        out = F.when(F.col("table_name") == F.lit(table), F.lit(source)).otherwise(out)
    return out


_METRIC_SCHEMA = (
    "table_name string, database string, schema string, release string, row_count bigint, "
    "patient_count bigint, max_date date, duplicate_rows bigint, duplicate_percentage double"
)


def _spec_switch_rows(rows: DataFrame, specs: list[MeasureSpec]) -> list[DataFrame]:
    """Measure rows of one source whose snapshots use different specs, chosen
    per row by ``spec_id``; one projection, so the source is scanned once.
    Specs whose patients are outside the duplicate key get a second,
    patient-only projection."""
    fused = [(i, s) for i, s in enumerate(specs)]

    def switch(values: list[tuple[int, Column]], default: Column) -> Column:
        out = default
        for i, v in values:
            out = F.when(F.col("spec_id") == F.lit(i), v).otherwise(out)
        return out

    def project(parts: list[tuple[int, MeasureSpec]]) -> DataFrame:
        if len(parts) == 1 and len(specs) == 1:
            return measure_rows(rows, parts[0][1])
        return rows.filter(F.col("spec_id").isin([i for i, _ in parts])).select(
            *[F.col(c) for c in SNAPSHOT_KEY],
            switch([(i, F.lit(bool(s.key_cols))) for i, s in parts], F.lit(False)).alias("keyed"),
            switch([(i, F.lit(bool(s.patient_cols))) for i, s in parts], F.lit(False)).alias("has_patient"),
            switch([(i, F.lit(bool(s.date_cols))) for i, s in parts], F.lit(False)).alias("dated"),
            switch([(i, key_tuple(s.key_cols)) for i, s in parts if s.key_cols], F.lit(None).cast(KEY_TYPE)).alias("grp"),
            switch([(i, patient_tuple(s.patient_cols)) for i, s in parts if s.patient_cols], F.lit(None).cast(PATIENT_TYPE)).alias("patient"),
            switch([(i, first_present_date(*s.date_cols)) for i, s in parts if s.date_cols], F.lit(None).cast("date")).alias("event_date"),
        )

    plain = [(i, s if s.fused() else MeasureSpec(s.key_cols, (), s.date_cols)) for i, s in fused]
    out = [project(plain)]
    extra = [(i, MeasureSpec((), s.patient_cols, ())) for i, s in fused if not s.fused()]
    if extra:
        out.append(project(extra))
    return out
