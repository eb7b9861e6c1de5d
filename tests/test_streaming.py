"""Streaming gate and measures: final results equal the batch ones, also
when rows arrive in several batches and the query restarts midway."""

import os

import pytest
from pyspark.sql import functions as F

from releasegate import jobs
from releasegate.operators import releases as R
from releasegate.sources.registry import read_registry
from releasegate.streaming import gate as SG
from releasegate.streaming import snapshots as SS
from releasegate.streaming.sources import read_stream, run_to_end, stream_location
from tests.helpers import rows_of

SOURCES = [
    "pharmacy_events", "medical_events", "inpatient_events", "non_inpatient_events", "pharmacy_claims",
    "medical_headers", "medical_service_lines", "patient_records", "reference_records",
]


def _split(spark, src_dir, dst_dir, name, parts, seed=3):
    """Write a table as ``parts`` files in shuffled order, returning the
    file paths so a test can release them a few at a time."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    staging = f"{dst_dir}/staging-{name}"
    df.orderBy(F.rand(seed)).repartition(parts).write.mode("overwrite").parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def _release(files, target):
    os.makedirs(target, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(target, os.path.basename(f)))


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_stream_gate_restarts_without_double_counting(spark, scratch, which, request):
    directory = request.getfixturevalue(which)
    registry = read_registry(spark, f"{directory}/qa_registry.parquet")
    files = _split(spark, directory, scratch, "cohort_runs", 4)
    target = f"{scratch}/cohort_runs.parquet"
    schema = spark.read.parquet(f"{directory}/cohort_runs.parquet").schema
    state = f"{scratch}/state"
    _release(files[:2], target)
    run_to_end(SG.stream_gate(spark, registry, read_stream(spark, stream_location(scratch, "cohort_runs"), schema, 1), state))
    _release(files[2:], target)
    run_to_end(SG.stream_gate(spark, registry, read_stream(spark, stream_location(scratch, "cohort_runs"), schema, 1), state))
    got = SG.read_decisions(spark, state)
    runs = spark.read.parquet(f"{directory}/cohort_runs.parquet")
    expected = R.gate_datasets(R.pending_datasets(registry), runs)
    assert rows_of(got) == rows_of(expected)
    assert SG.read_history(spark, state).count() == runs.join(
        registry.select(F.col("Database").alias("database")).distinct(), "database", "left_semi"
    ).count()


def test_stream_volume_and_freshness_match_batch(spark, scratch, sf0001):
    for name in SOURCES:
        files = _split(spark, sf0001, scratch, name, 3)
        _release(files[:2], f"{scratch}/{name}.parquet")
    registry = read_registry(spark, f"{sf0001}/qa_registry.parquet")
    state, fresh = f"{scratch}/volume", f"{scratch}/fresh"
    rows = SS.stream_measure_rows(spark, scratch, registry, max_files_per_trigger=1)
    for q in SS.stream_volume(rows, state):
        run_to_end(q)
    run_to_end(SS.stream_freshness(SS.stream_measure_rows(spark, scratch, registry, dated_only=True), fresh))
    for name in SOURCES:
        staging = f"{scratch}/staging-{name}"
        rest = sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))[2:]
        _release(rest, f"{scratch}/{name}.parquet")
    rows = SS.stream_measure_rows(spark, scratch, registry, max_files_per_trigger=1)
    for q in SS.stream_volume(rows, state):
        run_to_end(q)
    run_to_end(SS.stream_freshness(SS.stream_measure_rows(spark, scratch, registry, dated_only=True), fresh))

    batch = jobs.snapshot_metrics(spark, sf0001)
    assert rows_of(SS.read_volume(spark, state)) == rows_of(
        batch, ["table_name", "database", "schema", "release", "row_count", "patient_count"]
    )
    assert rows_of(SS.read_freshness(spark, fresh)) == rows_of(jobs.max_event_date(spark, sf0001))
