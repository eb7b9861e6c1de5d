"""Readers: registry files, per-database history tables, snapshots."""

import datetime as dt

import pytest

from releasegate.operators import releases as R
from releasegate.sources.history import read_run_history
from releasegate.sources.registry import RegistryError, read_registry
from releasegate.sources.snapshots import MissingSnapshotError, SnapshotStore


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_registry_csv_by_header_name(spark, scratch):
    # Made-up registry rows; columns out of order, optional ones partly absent.
    path = f"{scratch}/registry.csv"
    _write(path, 'Email,Schema,Database,Extra\n"  owner@example.com\t",S1,DB1,x\n,S2,DB2,y\n"a@example.com;b@example.com",S3,DB3,z\n')
    rows = sorted(read_registry(spark, path).collect())
    assert [tuple(r) for r in rows] == [
        ("DB1", "S1", "", "", "owner@example.com"),
        ("DB2", "S2", "", "", ""),
        ("DB3", "S3", "", "", "a@example.com;b@example.com"),
    ]


def test_registry_keeps_status_text(spark, scratch):
    path = f"{scratch}/registry.csv"
    _write(path, 'Database,Schema,Fabric,Status\nDB,S," KRD "," QA done "\nDB,T,,\n')
    rows = {r["Schema"]: r for r in read_registry(spark, path).collect()}
    assert rows["S"]["Status"] == " QA done " and rows["S"]["Fabric"] == " KRD "
    assert rows["T"]["Status"] == "" and rows["T"]["Fabric"] == ""
    assert [r["Schema"] for r in R.pending_datasets(read_registry(spark, path)).collect()] == ["T"]


def test_registry_without_schema_is_an_error(spark, scratch):
    path = f"{scratch}/registry.csv"
    _write(path, "Database,Status\nDB,\n")
    with pytest.raises(RegistryError):
        read_registry(spark, path)


def test_history_per_database_tables(spark):
    registry = spark.createDataFrame(
        [("HISTA", "S", "", "", ""), ("HISTB", "S", "", "", "")],
        "Database string, Schema string, Fabric string, Status string, Email string",
    )
    runs = spark.createDataFrame(
        [(7, "QA", '["T_2"]', dt.datetime(2024, 2, 1)), (6, "LATEST", '["T_1"]', dt.datetime(2024, 1, 1))],
        "cohort_id bigint, status string, table_info string, run_start_time timestamp",
    )
    runs.createOrReplaceTempView("hista_runs")
    history = read_run_history(spark, registry, history_of=lambda d: spark.table(f"{d}_runs"))
    assert {r["database"] for r in history.runs.collect()} == {"HISTA"}
    errors = history.errors.collect()
    assert [r["database"] for r in errors] == ["HISTB"]
    gate = {r["database"]: r["outcome"] for r in R.gate_datasets(registry, history.runs, history.errors).collect()}
    assert gate == {"HISTA": "READY", "HISTB": "ERROR"}


def test_read_snapshot(spark, sf0001):
    store = SnapshotStore.parquet(spark, sf0001)
    first = spark.read.parquet(f"{sf0001}/pharmacy_events.parquet").select("database", "schema", "release").first()
    snap = store.read_snapshot("PHARMACY_EVENTS", first["database"], first["schema"], first["release"])
    assert snap.columns == [
        "pharmacy_event_id", "patient_id", "fill_date", "ndc_code", "days_supply", "quantity_dispensed", "paid_amount",
    ]
    assert snap.count() > 0
    with pytest.raises(MissingSnapshotError, match="missing table PHARMACY_EVENTS_nope"):
        store.read_snapshot("PHARMACY_EVENTS", first["database"], first["schema"], "nope")
    shared = spark.read.parquet(f"{sf0001}/patient_records.parquet").select(
        "database", "schema", "release", "table_name"
    ).first()
    rows = store.read_snapshot(shared["table_name"], shared["database"], shared["schema"], shared["release"])
    assert "table_name" not in rows.columns and "release" not in rows.columns


def test_partitioned_sources_prune_by_release(spark, sf0001, scratch):
    import datetime as dt

    from releasegate.plans.run import QaInputs, ReleaseQa

    for name in ("pharmacy_events", "medical_events", "patient_records", "reference_records"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.partitionBy("database", "schema", "release").parquet(
            f"{scratch}/{name}"
        )
    store = SnapshotStore.parquet(spark, scratch)
    frame = store.frame("PHARMACY_EVENTS")
    assert dict(frame.dtypes)["release"] == "string"
    flat = QaInputs.from_directory(spark, sf0001)
    inputs = QaInputs(flat.registry, flat.history, store)
    parted = ReleaseQa(inputs, dt.datetime(2025, 7, 1)).suite("plaid", "qa_rowcount")
    expected = ReleaseQa(flat, dt.datetime(2025, 7, 1)).suite("plaid", "qa_rowcount")
    assert sorted(parted.collect(), key=repr) == sorted(expected.collect(), key=repr)
    plan = frame.filter(frame["release"].isin("20250101"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(release" in plan or "PartitionFilters: [release" in plan


def test_command_line_run_resumes(spark, sf0001, scratch, capsys):
    from releasegate.__main__ import main
    from releasegate.sources.sinks import latest_registry_version

    assert main(["run", sf0001, scratch, "--checked-at", "2025-07-01T00:00:00"]) == 0
    first = latest_registry_version(spark, f"{scratch}/registry")
    assert first is not None
    assert main(["run", sf0001, scratch, "--checked-at", "2025-07-01T00:00:00"]) == 0
    second = latest_registry_version(spark, f"{scratch}/registry")
    assert second > first
    assert "registry version:" in capsys.readouterr().out
