"""Run reports: registry statuses and the owner digest."""

import datetime as dt

from releasegate.plans.reports import owner_digest, update_registry

TS = dt.datetime(2025, 7, 1)
REGISTRY = "Database string, Schema string, Fabric string, Status string, Email string"


def test_owner_digest(spark):
    # Made-up owners and addresses.
    pending = spark.createDataFrame(
        [("D", "A", "plaid", "", " one@example.com\t"), ("D", "A", "plaid", "", "two@example.com;three@example.net"),
         ("D", "B", "krd", "", ""), ("D", "C", "ht", "", "four@example.com"), ("D", "E", "ht", "", "five@example.com")],
        REGISTRY,
    )
    details = spark.createDataFrame([("D", "A"), ("D", "A"), ("D", "B"), ("D", "C")], "database string, schema string")
    alerts = spark.createDataFrame(
        [("D", "A", "X ROW DELTA", "m", "X", TS), ("D", "A", "Y ROW DELTA", "m", "Y", TS)],
        "database string, schema string, alert_type string, message string, table_name string, timestamp timestamp",
    )
    rows = {(r["schema"], r["recipient"]): r for r in owner_digest(pending, details, alerts, "/r/details", "/r/alerts").collect()}
    assert set(rows) == {("A", "one@example.com"), ("A", "two@example.com;three@example.net"), ("C", "four@example.com")}
    a = rows[("A", "one@example.com")]
    assert (a["subject"], a["alert_count"]) == ("QA Report & Alerts for D.A", 2)
    assert a["details_path"] == "/r/details/database=D/schema=A" and a["alerts_path"] == "/r/alerts/database=D/schema=A"
    c = rows[("C", "four@example.com")]
    assert (c["alert_count"], c["alerts_path"]) == (0, None)


def test_update_registry_keeps_unchecked_rows(spark):
    registry = spark.createDataFrame(
        [("D", "A", "plaid", "", "x"), ("D", "A", "plaid", "pending", "y"), ("D", "B", "krd", "QA done", ""),
         ("D", "C", "ht", None, ""), ("D", "E", "ht", "", ""), ("D", "F", "", "", "")],
        REGISTRY,
    )
    summary = spark.createDataFrame(
        [("D", "A", "QA_EXECUTED"), ("D", "C", "QA_ERROR"), ("D", "E", "SKIPPED_RELEASED"), ("D", "F", "NO_METADATA")],
        "database string, schema string, status string",
    )
    got = sorted((r["Schema"], r["Status"], r["Email"]) for r in update_registry(registry, summary).collect())
    assert got == [("A", "QA done", "x"), ("A", "QA done", "y"), ("B", "QA done", ""), ("C", "ERROR", ""),
                   ("E", "Released", ""), ("F", "NO_METADATA", "")]


def test_release_calendar(spark):
    from releasegate.plans.backfill import release_calendar

    t = dt.datetime
    runs = spark.createDataFrame(
        [("D", 1, "ARCHIVED", '["T_b"]', t(2024, 1, 1)), ("D", 2, "ARCHIVED", '["T_b"]', t(2024, 3, 1)),
         ("D", 3, "LATEST", '["T_a"]', t(2024, 3, 1)), ("D", 4, "QA", '["T_c"]', None),
         ("D", 5, "QA", "n/a", t(2024, 4, 1)), ("D", 6, "QA", '["T_d"]', t(2024, 5, 1))],
        "database string, cohort_id bigint, status string, table_info string, run_start_time timestamp",
    )
    got = [(r["release"], r["release_order"], r["previous_release"]) for r in
           release_calendar(runs).orderBy("release_order").collect()]
    assert got == [("a", 1, None), ("b", 2, "a"), ("d", 3, "b")]
