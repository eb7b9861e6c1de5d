"""Snapshot measures kept current while claim rows stream in.

Rows arrive in any order and batches, late rows for old releases included.
Three streaming aggregations over the union of the source streams:

* rows per snapshot - a plain streaming count;
* distinct patients per snapshot - a streaming aggregation keyed by
  (snapshot, patient), whose state spreads over the cluster's state stores
  instead of holding one snapshot's patients in one task;
* newest event date per snapshot - a streaming max.

Each query writes with ``foreachBatch`` into a folder owned by the batch
(or overwrites its complete result), so a replayed batch rewrites instead
of appending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from releasegate.operators.checks import MeasureSpec, measure_rows, patient_tuple
from releasegate.plans.profiles import Profile
from releasegate.plans.snapshots import available, dated_tables, event_specs, patient_kinds, union_all
from releasegate.operators.releases import dataset_profiles
from releasegate.sources.snapshots import EVENT_SOURCES, PATIENT_SOURCE, REFERENCE_SOURCE, SNAPSHOT_KEY
from releasegate.streaming.sources import read_stream, run_to_end, stream_location


def _schemas(spark: SparkSession, directory: str, names) -> dict:
    """Schemas of the source tables, read once from the files at rest."""
    out = {}
    for name in names:
        try:
            out[name] = spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet").schema
        except AnalysisException:
            continue
    return out


def stream_measure_rows(
    spark: SparkSession,
    directory: str,
    registry: DataFrame,
    profiles: dict[str, Profile] | None = None,
    dated_only: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming measure rows of every source table under ``directory``.
    Patient-level rows get their patient key from the dataset's registry
    profile through a stream-static join."""
    specs = dated_tables(profiles) if dated_only else event_specs(profiles)
    names = [EVENT_SOURCES[t] for t in specs] + ([] if dated_only else [PATIENT_SOURCE, REFERENCE_SOURCE])
    schemas = _schemas(spark, directory, names)
    frames = []
    for table, spec in specs.items():
        source = EVENT_SOURCES[table]
        if source not in schemas:
            continue
        stream = read_stream(spark, stream_location(directory, source), schemas[source], max_files_per_trigger)
        stream = stream.withColumn("table_name", F.lit(table))
        spec = available(spec, set(schemas[source].fieldNames()))
        frames.append(measure_rows(stream, MeasureSpec((), spec.patient_cols, spec.date_cols)))
    if not dated_only and PATIENT_SOURCE in schemas:
        stream = read_stream(spark, stream_location(directory, PATIENT_SOURCE), schemas[PATIENT_SOURCE], max_files_per_trigger)
        cols = set(schemas[PATIENT_SOURCE].fieldNames())
        tagged = stream.join(dataset_profiles(registry, profiles), ["database", "schema"], "left")
        patient = F.lit(None).cast("struct<p1:string,p2:string,p3:string>")
        known = F.lit(False)
        for name, pcols in sorted(patient_kinds(profiles).items()):
            if not set(pcols) <= cols:
                continue
            hit = F.col("profile") == F.lit(name)
            patient = F.when(hit, patient_tuple(pcols)).otherwise(patient)
            known = known | F.coalesce(hit, F.lit(False))
        frames.append(measure_rows(tagged, MeasureSpec(), patient=patient, has_patient=known))
    if not dated_only and REFERENCE_SOURCE in schemas:
        stream = read_stream(spark, stream_location(directory, REFERENCE_SOURCE), schemas[REFERENCE_SOURCE], max_files_per_trigger)
        frames.append(measure_rows(stream, MeasureSpec()))
    return union_all(frames)


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _start(frame: DataFrame, state: str, name: str, available_now: bool):
    writer = (
        frame.writeStream.outputMode("complete")
        .foreachBatch(_overwrite(f"{state.rstrip('/')}/{name}"))
        .option("checkpointLocation", f"{state.rstrip('/')}/checkpoint-{name}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _append_new_keys(path: str):
    """Write the keys a micro-batch created to the batch's own folder.

    A key that this batch created was first and last seen at the same time. No
    other keys are written, so the folders hold each key about once instead of
    once per batch that touched it. A clock that steps back loses no key.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.filter(F.col("first_seen") == F.col("last_seen")).drop("first_seen", "last_seen")
        fresh.write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")
    return write


def stream_volume(rows: DataFrame, state: str, available_now: bool = True) -> list:
    """Start the row-count and distinct-patient queries over streaming
    measure rows; results land in ``<state>/rows`` and ``<state>/patients``.

    Distinct patients are kept as a streaming aggregation keyed by
    (snapshot, patient), not as a deduplication: aggregations combine rows
    map-side before the state-store shuffle, so a placeholder patient that
    holds a large share of the rows never floods one task. Each micro-batch
    writes the keys it created to its own folder (replayed batches
    overwrite it), and readers count distinct keys per snapshot.
    """
    counts = rows.groupBy(*SNAPSHOT_KEY, "has_patient").agg(F.count(F.lit(1)).alias("row_count"))
    base = state.rstrip("/")
    patients = (
        rows.filter(F.col("patient").isNotNull())
        .withColumn("seen_at", F.current_timestamp())
        .groupBy(*SNAPSHOT_KEY, "patient")
        .agg(F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))
    )
    writer = (
        patients.writeStream.outputMode("update")
        .foreachBatch(_append_new_keys(f"{base}/patients"))
        .option("checkpointLocation", f"{base}/checkpoint-patients")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return [_start(counts, state, "rows", available_now), writer.start()]


def read_volume(spark: SparkSession, state: str) -> DataFrame:
    """Current row and distinct-patient counts per snapshot."""
    base = state.rstrip("/")
    counts = spark.read.parquet(f"{base}/rows")
    try:
        touched = spark.read.parquet(f"{base}/patients").select(*SNAPSHOT_KEY, "patient")
        patients = touched.groupBy(*SNAPSHOT_KEY).agg(F.count_distinct("patient").alias("patient_count"))
    except AnalysisException:
        patients = spark.createDataFrame(
            [], "table_name string, database string, schema string, release string, patient_count bigint"
        )
    joined = counts.join(patients, list(SNAPSHOT_KEY), "left")
    return joined.select(
        *SNAPSHOT_KEY,
        F.col("row_count").cast("bigint"),
        F.when(F.col("has_patient"), F.coalesce(F.col("patient_count"), F.lit(0))).cast("bigint").alias("patient_count"),
    )


def stream_freshness(rows: DataFrame, state: str, available_now: bool = True):
    """Start the newest-date query; results land in ``<state>/dates``."""
    newest = rows.groupBy(*SNAPSHOT_KEY).agg(F.max("event_date").alias("max_date"))
    return _start(newest, state, "dates", available_now)


def read_freshness(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(f"{state.rstrip('/')}/dates").select(*SNAPSHOT_KEY, "max_date")


def volume_until_caught_up(spark, directory, registry, state, profiles=None) -> DataFrame:
    rows = stream_measure_rows(spark, directory, registry, profiles)
    for q in stream_volume(rows, state):
        run_to_end(q)
    return read_volume(spark, state)


def freshness_until_caught_up(spark, directory, registry, state, profiles=None) -> DataFrame:
    rows = stream_measure_rows(spark, directory, registry, profiles, dated_only=True)
    run_to_end(stream_freshness(rows, state))
    return read_freshness(spark, state)
