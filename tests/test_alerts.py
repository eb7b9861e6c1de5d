"""Alert rules and texts."""

import datetime as dt

from releasegate.operators import alerts as A

TS = dt.datetime(2025, 7, 1)
DELTA_SCHEMA = (
    "database string, schema string, table_name string, version string, row_count bigint, "
    "row_delta bigint, row_delta_pct double, patient_count bigint, patient_delta bigint, patient_delta_pct double"
)


def test_staleness_buckets(spark):
    rows = [
        ("MAX INPATIENT DATE LATEST", "2024-01-31"), ("MAX INPATIENT DATE PREVIOUS", "2024-01-31"),
        ("MAX NON_INPATIENT SERVICE_DATE LATEST", "2024-02-29"),
        ("MAX NON_INPATIENT SERVICE_DATE PREVIOUS", "2024-01-31"),
        ("MAX RX FILL_DATE LATEST", "2024-01-31 23:59:59"), ("MAX RX FILL_DATE PREVIOUS", "2024-01-31 01:00:00"),
        ("MAX SERVICE_DATE LATEST", "2024-01-01"), ("MAX SERVICE_DATE PREVIOUS", "2024-01-31"),
        ("MAX SERVICE_LINE DATE (LATEST)", None), ("MAX SERVICE_LINE DATE (PREVIOUS)", "junk"),
        ("SOMETHING ELSE LATEST", "2024-01-01"),
    ]
    fresh = spark.createDataFrame([("D", "S", t, r) for t, r in rows], "database string, schema string, test string, result string")
    buckets = A.freshness_buckets(fresh)
    alerts = {r["alert_type"]: r for r in A.stale_alerts(buckets, TS).collect()}
    assert set(alerts) == {"INPATIENT DATE STALE", "RX FILL DATE STALE"}
    assert alerts["INPATIENT DATE STALE"]["message"] == "INPATIENT DATE SAME → 2024-01-31"
    assert alerts["RX FILL DATE STALE"]["table_name"] == "RX FILL DATE"
    by_bucket = {r["bucket"]: r for r in buckets.collect()}
    assert set(by_bucket) == {"INPATIENT DATE", "NON_INPATIENT SERVICE DATE", "RX FILL DATE", "SERVICE DATE"}
    regress = {r["bucket"]: r for r in A.date_regression_check(buckets).collect()}
    assert regress["SERVICE DATE"]["regressed"] and regress["SERVICE DATE"]["days_back"] == 30
    assert not regress["NON_INPATIENT SERVICE DATE"]["regressed"]
    assert regress["INPATIENT DATE"]["days_back"] == 0
    assert "SERVICE LINE DATE" not in regress


def test_drift_alerts(spark):
    cases = [("A", 2.0), ("B", 2.01), ("C", -2.01), ("D", 14.38), ("E", -100.0), ("F", None), ("G", -9.84)]
    rows = [("D", "S", t, "new", 1, 1, p, 1, 1, p) for t, p in cases]
    rows.append(("D", "S", "H", "previous", 1, None, None, 1, None, None))
    deltas = spark.createDataFrame(rows, DELTA_SCHEMA)
    got = {r["table_name"]: r["message"] for r in A.row_delta_alerts(deltas, TS).collect()}
    assert set(got) == {"B", "C", "D", "E", "G"}
    assert got["B"] == "B row delta > ±2% → 2.01%"
    assert got["E"] == "E row delta > ±2% → -100.00%"
    patient = {r["alert_type"] for r in A.patient_delta_alerts(deltas, TS, threshold=2.5).collect()}
    assert patient == {"D PATIENT DELTA", "E PATIENT DELTA", "G PATIENT DELTA"}
    named = spark.createDataFrame([("D", "S", "PATIENT_DEMOGRAPHICS", "new", 1, 1, 5.0, 1, 1, None)], DELTA_SCHEMA)
    (msg,) = [r["message"] for r in A.row_delta_alerts(named, TS, threshold=2.5).collect()]
    assert msg == "PATIENT DEMOGRAPHICS row delta > ±2.5% → 5.00%"


def test_duplicate_metrics_and_alerts(spark):
    details = spark.createDataFrame(
        [("D", "S", "D.S", None, 62.5, None, 0.0), ("D", "S", "D.S", None, None, 0.01, None),
         ("D", "S", "D.S", None, None, None, 0.004)],
        "database string, schema string, tablename string, table_name string, "
        "RX_DUPLICATE_PERCENTAGE double, non_inpatient_duplicate_percentage double, "
        "headers_duplicate_percentage double",
    )
    metrics = {(r["metric_column"], r["percentage"]): r["table_name"] for r in A.duplicate_metrics(details).collect()}
    assert metrics[("rx_duplicate_percentage", 62.5)] == "PHARMACY_EVENTS"
    assert metrics[("non_inpatient_duplicate_percentage", 0.01)] == "NON_INPATIENT_EVENTS"
    assert metrics[("headers_duplicate_percentage", 0.0)] == "MEDICAL_HEADERS"
    alerts = {r["alert_type"]: r["message"] for r in A.duplicate_alerts(A.duplicate_metrics(details), TS).collect()}
    assert alerts == {
        "PHARMACY_EVENTS DUPLICATES": "Duplicates detected -> 62.50%",
        "NON_INPATIENT_EVENTS DUPLICATES": "Duplicates detected -> 0.01%",
    }


def test_alert_table_name(spark):
    details = spark.createDataFrame(
        [("D", "S", "D.S", "PATIENT_DEMOGRAPHICS"), ("D", "S", "D.S", "  "), ("D", "S", " ", None)],
        "database string, schema string, tablename string, table_name string",
    )
    got = [(r["name"], r["display_name"]) for r in A.alert_table_name(details).collect()]
    assert got == [("PATIENT_DEMOGRAPHICS", "PATIENT DEMOGRAPHICS"), ("D.S", "D.S"), ("D_S", "D S")]
