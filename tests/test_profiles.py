"""Profiles on small built deliveries: optional tables, unknown profiles,
default profiles and caller-declared profiles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from releasegate.plans.profiles import HT, SHIPPED, TOKENS, Profile, TableSpec
from releasegate.plans.run import QaInputs, ReleaseQa
from releasegate.sources.history import read_run_history
from releasegate.sources.registry import normalize_registry
from releasegate.sources.snapshots import SnapshotStore

TS = dt.datetime(2025, 7, 1)
TAG = "database string, schema string, release string"


def _store(spark, frames):
    def load(name):
        if name not in frames:
            raise AnalysisException(f"no table {name}")
        return frames[name]

    return SnapshotStore(spark, load)


@pytest.fixture(scope="module")
def delivery(spark):
    d1, d2 = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    # Made-up claims rows for two releases of one ht dataset; odd rows included
    # (NULL tokens, a repeated claim, a row without dates).
    claims = spark.createDataFrame(
        [("DB1", "S1", r, f"c{i}", t1, t2, d1 if r == "1" else d2)
         for r in ("1", "2") for i, (t1, t2) in enumerate([("a", "b"), ("a", None), (None, None), ("a", "b")])]
        + [("DB1", "S1", "2", "c0", "a", "b", d2)],
        f"{TAG}, claim_id string, patient_token_1 string, patient_token_2 string, fill_date date",
    )
    headers = spark.createDataFrame(
        [("DB1", "S1", r, f"e{i}", "a", "b") for r in ("1", "2") for i in range(3)],
        f"{TAG}, encounter_key string, patient_token_1 string, patient_token_2 string",
    )
    lines = spark.createDataFrame(
        [("DB1", "S1", r, "e0", "a", "b", None, None, d1) for r in ("1", "2")]
        + [("DB1", "S1", "2", "e1", None, None, None, None, None)],
        f"{TAG}, encounter_key string, patient_token_1 string, patient_token_2 string, "
        "service_to date, service_from date, date_of_service date",
    )
    patients = spark.createDataFrame(
        [("DB1", "S1", r, t, None, "a", str(i)) for r in ("1", "2") for t in ("PATIENT_ENROLLMENT", "PATIENT_SUMMARIES") for i in range(2)],
        f"{TAG}, table_name string, patient_id string, patient_token_1 string, patient_token_2 string",
    )
    reference = spark.createDataFrame(
        [("DB1", "S1", r, t, "k") for r in ("1", "2") for t in ("PLANS", "PAYERS", "PROVIDER_SUMMARIES")],
        f"{TAG}, table_name string, record_key string",
    )
    frames = {
        "pharmacy_claims": claims, "medical_headers": headers, "medical_service_lines": lines,
        "patient_records": patients, "reference_records": reference,
    }
    registry = normalize_registry(spark.createDataFrame(
        [("DB1", "S1", "Houndstooth", "", "o@example.com"), ("DB2", "S2", "mystery", "", "")],
        "Database string, Schema string, Fabric string, Status string, Email string",
    ))
    runs = spark.createDataFrame(
        [(db, 2, "QA", '{"a": "PHARMACY_2"}', dt.datetime(2024, 3, 1)) for db in ("DB1", "DB2")]
        + [(db, 1, "LATEST", '{"a": "PHARMACY_1"}', dt.datetime(2024, 2, 1)) for db in ("DB1", "DB2")],
        "database string, cohort_id bigint, status string, table_info string, run_start_time timestamp",
    )
    history = read_run_history(spark, registry, runs=lambda: runs)
    return QaInputs(registry, history, _store(spark, frames))


def test_optional_tables_are_skipped(delivery):
    qa = ReleaseQa(delivery, TS)
    errors = [r for r in qa.check_errors.collect() if r["database"] == "DB1"]
    assert errors == []
    tables = {r["table_name"] for r in qa.suite("ht", "qa_rowcount").collect()}
    assert tables == {"MEDICAL_HEADERS", "MEDICAL_SERVICE_LINES", "PHARMACY", "PATIENT_ENROLLMENT",
                      "PATIENT_SUMMARIES", "PLANS", "PAYERS", "PROVIDER_SUMMARIES"}
    new = {r["table_name"]: r for r in qa.release_deltas.collect() if r["version"] == "new"}
    assert (new["PHARMACY"]["row_count"], new["PHARMACY"]["patient_count"]) == (5, 3)
    assert new["MEDICAL_SERVICE_LINES"]["patient_count"] == 2
    dup = qa.suite("ht", "qa_duplicate").collect()[0]
    assert (dup["pharmacy_duplicate_rows"], dup["pharmacy_total_rows"], dup["pharmacy_duplicate_percentage"]) == (2, 5, 40.0)
    fresh = {r["test"]: r["result"] for r in qa.freshness_report.collect()}
    assert fresh == {
        "MAX RX FILL_DATE (LATEST)": "2024-02-29", "MAX RX FILL_DATE (PREVIOUS)": "2024-01-31",
        "MAX SERVICE_LINE DATE (LATEST)": "2024-01-31", "MAX SERVICE_LINE DATE (PREVIOUS)": "2024-01-31",
    }
    stale = {r["alert_type"] for r in qa.alerts.collect() if r["alert_type"].endswith("STALE")}
    assert stale == {"SERVICE LINE DATE STALE"}


def test_unknown_profile_is_an_error_row(delivery):
    qa = ReleaseQa(delivery, TS)
    rows = [r for r in qa.detail_report.collect() if r["database"] == "DB2"]
    errors = [r for r in rows if r["error"] is not None]
    # Every ready dataset has a duplicate row, empty if nothing was checked.
    assert [r["check"] for r in rows if r["error"] is None] == ["qa_duplicate"]
    assert sorted(r["check"] for r in errors) == ["qa_date_range", "qa_duplicate", "qa_rowcount"]
    assert all(r["error"] == "no checks for profile mystery" for r in errors)
    status = {r["database"]: r["status"] for r in qa.summary.collect()}
    assert status == {"DB1": "QA_EXECUTED", "DB2": "QA_ERROR"}
    registry = {r["Database"]: r["Status"] for r in qa.registry_update.collect()}
    assert registry == {"DB1": "QA done", "DB2": "ERROR"}


def test_default_profile_fills_unknown_profiles(delivery):
    qa = ReleaseQa(delivery, TS, default_profile="ht")
    checks = qa.assignments.filter(F.col("database") == "DB2").collect()
    assert {r["table_name"] for r in checks} == {t.name for t in HT.tables}
    assert all(r["error"] is None and r["spec_profile"] == "ht" for r in checks)
    missing = {r["error"] for r in qa.check_errors.collect() if r["database"] == "DB2"}
    assert "missing table PHARMACY_2" in missing and not any("ALLOWED" in e for e in missing)


def test_declared_profile_names_its_buckets_and_tables(delivery, spark):
    custom = Profile("mystery", (
        TableSpec("PHARMACY", patient_cols=TOKENS, duplicate_key=("claim_id",), duplicate_prefix="claims",
                  date_cols=("fill_date",), date_label="NEWEST CLAIM DAY", bucket="CLAIM DAY",
                  alert_table="PHARMACY"),
    ))
    registry = delivery.registry.withColumn(
        "Database", F.when(F.col("Database") == "DB2", "DB1").otherwise(F.col("Database"))
    ).withColumn("Schema", F.when(F.col("Schema") == "S2", "S1X").otherwise(F.col("Schema")))
    frames = {n: delivery.store.source(n) for n in ("pharmacy_claims", "medical_headers", "medical_service_lines",
                                                     "patient_records", "reference_records")}
    frames["pharmacy_claims"] = frames["pharmacy_claims"].unionByName(
        frames["pharmacy_claims"].withColumn("schema", F.lit("S1X"))
    )
    inputs = QaInputs(registry, delivery.history, _store(spark, frames))
    qa = ReleaseQa(inputs, TS, profiles={**SHIPPED, "mystery": custom})
    report = {r["schema"]: r for r in qa.duplicate_report.collect()}
    assert (report["S1X"]["claims_duplicate_rows"], report["S1X"]["claims_total_rows"]) == (2, 5)
    fresh = {r["test"] for r in qa.freshness_report.collect() if r["schema"] == "S1X"}
    assert fresh == {"NEWEST CLAIM DAY LATEST", "NEWEST CLAIM DAY PREVIOUS"}
    buckets = {r["bucket"] for r in qa.freshness_buckets.collect() if r["schema"] == "S1X"}
    assert buckets == {"CLAIM DAY"}
    dup_alerts = {r["alert_type"] for r in qa.duplicate_alerts.collect() if r["schema"] == "S1X"}
    assert dup_alerts == {"PHARMACY DUPLICATES"}
    volume = {r["table_name"]: r for r in qa.release_deltas.collect() if r["schema"] == "S1X" and r["version"] == "new"}
    assert volume["PHARMACY"]["patient_count"] == 3


def test_failed_checks_raise_one_alert_for_each_dataset(delivery):
    found = ReleaseQa(delivery, TS).error_alerts.collect()
    assert [(r["database"], r["alert_type"], r["message"]) for r in found] == [
        ("DB2", f"DB2.{found[0]['schema']} QA ERROR", "Checks failed -> qa_date_range, qa_duplicate, qa_rowcount (3)")
    ]
