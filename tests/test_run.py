"""The end-to-end run against a plain-Python statement of its rules, and the
delivery: written reports, restarts and failures."""

import datetime as dt
import os
import pathlib
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from releasegate import sql
from releasegate.plans.deliver import RunStopped, resume_inputs, run_qa
from releasegate.plans.profiles import SHIPPED
from releasegate.plans.run import QaInputs, ReleaseQa
from releasegate.session import SPARK_FAILURES
from releasegate.sources.history import read_run_history
from releasegate.sources.snapshots import SnapshotStore
from tests.helpers import duckdb_rows, rows_of
from tests.test_oracle import TABLES

TS = dt.datetime(2025, 7, 1)


def _pct(n, d):
    if n is None or not d:
        return None
    q = (Decimal(abs(n)) * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(q if n >= 0 else -q)


def _measures(directory):
    def table(job):
        names, rows = duckdb_rows(directory, sql.statements()[job], TABLES)
        return [dict(zip(names, r)) for r in rows]

    def key(r):
        return (r["table_name"], r["database"], r["schema"], r["release"])

    dates = {key(r): r["max_date"] for r in table("max_event_date")}
    rates = {key(r): r for r in table("duplicate_rate")}
    ids = {key(r): r for r in table("patient_volume")}
    tokens = {key(r): r for r in table("token_volume")}
    rows = {key(r): r for r in table("row_volume")}
    return dates, rates, ids, tokens, rows


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def run(spark, request):
    directory = request.getfixturevalue(request.param)
    qa = ReleaseQa(QaInputs.from_directory(spark, directory), TS)
    return directory, qa


def _expected(directory, qa):
    dates, rates, ids, tokens, rows = _measures(directory)
    ready = [r.asDict() for r in qa.ready.collect()]
    fresh, dups, deltas = set(), {}, set()
    for d in ready:
        profile = SHIPPED.get(d["profile"])
        if profile is None:
            continue
        db, sc, rv, bl = d["database"], d["schema"], d["review_suffix"], d["baseline_suffix"]
        for t in profile.tables:
            if t.date_cols:
                for suffix, label in ((rv, profile.review_label(t.date_label)), (bl, profile.baseline_label(t.date_label))):
                    k = (t.name, db, sc, suffix)
                    if k in dates:
                        day = dates[k]
                        fresh.add((db, sc, label, None if day is None else day.isoformat()))
            if t.duplicate_key:
                r = rates.get((t.name, db, sc, rv))
                dups[(db, sc, t.duplicate_prefix)] = (
                    (r["duplicate_rows"], r["total_rows"], r["duplicate_percentage"]) if r else (None, None, None)
                )
            vol = tokens if len(t.patient_cols) > 1 else ids if t.patient_cols else rows
            new, old = vol.get((t.name, db, sc, rv)), vol.get((t.name, db, sc, bl))
            if new and old:
                pc_new, pc_old = new["patient_count"], old["patient_count"]
                pd = None if pc_new is None else pc_new - pc_old
                deltas.add((db, sc, t.name, "new", new["row_count"], new["row_count"] - old["row_count"],
                            _pct(new["row_count"] - old["row_count"], old["row_count"]), pc_new, pd, _pct(pd, pc_old)))
                deltas.add((db, sc, t.name, "previous", old["row_count"], None, None, pc_old, None, None))
    return fresh, dups, deltas


def test_run_results_match_rules(run):
    directory, qa = run
    fresh, dups, deltas = _expected(directory, qa)
    got_fresh = {tuple(r) for r in qa.freshness_report.collect()}
    assert got_fresh == fresh
    got_deltas = {tuple(r) for r in qa.release_deltas.collect()}
    assert got_deltas == deltas
    report = {(r["database"], r["schema"]): r.asDict() for r in qa.duplicate_report.collect()}
    for (db, sc, p), values in dups.items():
        row = report[(db, sc)]
        assert (row[f"{p}_duplicate_rows"], row[f"{p}_total_rows"], row[f"{p}_duplicate_percentage"]) == values


def test_summary_and_registry(run):
    directory, qa = run
    gate = {(r["database"], r["schema"]): r["outcome"] for r in qa.gate.collect()}
    summary = {(r["database"], r["schema"]): r for r in qa.summary.collect()}
    assert set(summary) == set(gate)
    errors = {(r["database"], r["schema"]) for r in qa.detail_report.filter(F.col("error").isNotNull()).collect()}
    sums = {}
    for r in qa.release_deltas.collect():
        k = (r["database"], r["schema"])
        new, old = sums.get(k, (0, 0))
        sums[k] = (new + r["row_count"], old) if r["version"] == "new" else (new, old + r["row_count"])
    for k, row in summary.items():
        outcome = gate[k]
        if outcome == "READY":
            assert row["status"] == ("QA_ERROR" if k in errors else "QA_EXECUTED")
            assert (row["review_row_count"], row["latest_row_count"]) == sums.get(k, (0, 0))
        else:
            assert row["status"] == outcome
            assert (row["review_row_count"], row["latest_row_count"]) == (0, 0)
        if outcome == "NO_METADATA":
            assert (row["review_table"], row["latest_table"]) == ("", "")
        if outcome == "SKIPPED_RELEASED":
            assert row["review_table"].startswith("cohort:")
    status_of = {"NO_METADATA": "NO_METADATA", "SKIPPED_RELEASED": "Released", "ERROR_SUFFIX": "ERROR",
                 "QA_ERROR": "ERROR", "QA_EXECUTED": "QA done"}
    before = qa.inputs.registry.collect()
    after = qa.registry_update.collect()
    assert len(before) == len(after)
    for a in after:
        s = summary.get((a["Database"], a["Schema"]))
        if s is not None:
            assert a["Status"] == status_of[s["status"]]


def test_alerts_carry_run_timestamp(run):
    _, qa = run
    rows = qa.alerts.collect()
    assert rows and all(r["timestamp"] == TS for r in rows)
    ready = {(r["database"], r["schema"]) for r in qa.ready.collect()}
    assert {(r["database"], r["schema"]) for r in rows} <= ready


def test_delivery_round_trip_and_rerun(spark, sf001, scratch):
    inputs = QaInputs.from_directory(spark, sf001)
    first = run_qa(inputs, scratch, TS)
    qa = first.qa
    assert rows_of(first.details) == rows_of(qa.detail_report)
    assert rows_of(first.alerts) == rows_of(qa.alerts)
    assert rows_of(first.summary) == rows_of(qa.summary)
    assert rows_of(first.registry) == rows_of(qa.registry_update)
    digest = first.digest.collect()
    assert rows_of(spark.read.csv(f"{scratch}/digest", header=True).select("recipient")) == rows_of(first.digest.select("recipient"))
    assert all(os.path.isdir(r["details_path"]) and (not r["alerts_path"] or os.path.isdir(r["alerts_path"])) for r in digest)
    assert digest and all(r["subject"] == f"QA Report & Alerts for {r['database']}.{r['schema']}" for r in digest)

    first_details = rows_of(first.details)
    first_summary = first.summary.collect()
    second = run_qa(resume_inputs(spark, inputs, scratch), scratch, TS)
    done = {(r["database"], r["schema"]) for r in first_summary if r["status"] == "QA_EXECUTED"}
    again = {(r["database"], r["schema"]): r["status"] for r in second.summary.collect()}
    assert not done & set(again)
    before = {(r["database"], r["schema"]): r["status"] for r in first_summary}
    assert all(before[k] == v for k, v in again.items())
    # Rechecked datasets' detail folders were replaced, not appended to.
    rechecked = {(r["database"], r["schema"]) for r in second.qa.detail_report.collect()}
    expected = sorted(
        [r for r in first_details if (r[0], r[1]) not in rechecked] + rows_of(second.qa.detail_report), key=repr
    )
    from releasegate.sources.sinks import _read_partitioned

    assert rows_of(_read_partitioned(second.qa.detail_report, f"{scratch}/details")) == expected


def test_rerun_after_stop_before_registry(spark, sf001, scratch):
    inputs = QaInputs.from_directory(spark, sf001)
    with pytest.raises(RunStopped):
        run_qa(inputs, scratch, TS, stop_after="summary")
    second = run_qa(resume_inputs(spark, inputs, scratch), scratch, TS)
    full = ReleaseQa(inputs, TS).summary
    assert rows_of(second.summary) == rows_of(full)


def test_forced_recheck_covers_every_dataset(spark, sf001):
    inputs = QaInputs.from_directory(spark, sf001)
    forced = ReleaseQa(inputs, TS, force=True).summary
    distinct = inputs.registry.select("Database", "Schema").distinct().count()
    assert forced.count() == distinct


def test_missing_source_only_affects_its_tables(spark, sf001):
    store = SnapshotStore.parquet(spark, sf001)
    loader = store._loader

    def without_headers(name):
        if name == "medical_headers":
            return spark.read.parquet(f"{sf001}/no_such_table.parquet")
        return loader(name)

    inputs = QaInputs.from_directory(spark, sf001)
    broken = QaInputs(inputs.registry, inputs.history, SnapshotStore(spark, without_headers))
    qa = ReleaseQa(broken, TS)
    errors = qa.check_errors.collect()
    assert errors and all(r["table"] == "MEDICAL_HEADERS" for r in errors if "MEDICAL_HEADERS" in r["error"])
    assert {r["table"] for r in errors} >= {"MEDICAL_HEADERS"}
    healthy = ReleaseQa(inputs, TS)
    plaid = healthy.suite("plaid", "qa_rowcount").collect()
    assert sorted(plaid, key=repr) == sorted(qa.suite("plaid", "qa_rowcount").collect(), key=repr)
    statuses = {(r["database"], r["schema"]): r["status"] for r in qa.summary.collect()}
    ht_ready = {(r["database"], r["schema"]) for r in qa.ready.filter(F.col("profile") == "ht").collect()}
    assert ht_ready and all(statuses[k] == "QA_ERROR" for k in ht_ready)


def test_missing_column_is_an_error_row(spark, sf001):
    store = SnapshotStore.parquet(spark, sf001)
    loader = store._loader

    def without_fill_date(name):
        frame = loader(name)
        return frame.drop("fill_date") if name == "pharmacy_events" else frame

    inputs = QaInputs.from_directory(spark, sf001)
    qa = ReleaseQa(QaInputs(inputs.registry, inputs.history, SnapshotStore(spark, without_fill_date)), TS)
    errors = [r for r in qa.check_errors.collect() if "fill_date" in r["error"]]
    assert errors and all(r["check"] == "qa_date_range" and r["table"] == "PHARMACY_EVENTS" for r in errors)
    assert errors[0]["error"].startswith("missing column fill_date in PHARMACY_EVENTS_")
    assert not [r for r in qa.freshness_report.collect() if "FILL_DATE" in r["test"] and "RX" not in r["test"]]


def test_run_scans_each_source_once(spark, sf001):
    qa = ReleaseQa(QaInputs.from_directory(spark, sf001), TS)
    plan = qa.metrics_plan()._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 9
    assert all("In(release" in line or "PushedFilters" in line for line in scans)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    read = plan.split("pharmacy_events.parquet")[1].split("ReadSchema: ")[1].split("\n")[0]
    assert "paid_amount" not in read and "ndc_code" not in read


def test_unreadable_source_only_fails_its_checks(spark, sf001):
    store = SnapshotStore.parquet(spark, sf001)
    loader = store._loader

    def corrupt_pharmacy(name):
        frame = loader(name)
        if name != "pharmacy_events":
            return frame
        # Stands in for a file that fails only when its rows are read.
        return frame.withColumn("fill_date", F.when(F.col("fill_date").isNotNull(), F.raise_error(F.lit("FAILED_READ_FILE: bad block"))).cast("date"))

    inputs = QaInputs.from_directory(spark, sf001)
    qa = ReleaseQa(QaInputs(inputs.registry, inputs.history, SnapshotStore(spark, corrupt_pharmacy)), TS)
    failures = qa.read_failures.collect()
    assert {r["source"] for r in failures} == {"pharmacy_events"}
    errors = qa.read_errors.collect()
    assert errors and all(r["table"] == "PHARMACY_EVENTS" and r["error"].startswith("failed to read ") for r in errors)
    assert rows_of(qa.check_errors) == rows_of(ReleaseQa(inputs, TS).check_errors)
    healthy = ReleaseQa(inputs, TS)
    assert sorted(healthy.suite("ht", "qa_rowcount").collect(), key=repr) == sorted(
        qa.suite("ht", "qa_rowcount").collect(), key=repr
    )
    statuses = {(r["database"], r["schema"]): r["status"] for r in qa.summary.collect()}
    plaid = {(r["database"], r["schema"]) for r in qa.ready.filter(F.col("profile") == "plaid").collect()}
    assert plaid and all(statuses[k] == "QA_ERROR" for k in plaid)


def test_measures_do_not_depend_on_the_size_of_the_work_list(spark, sf001, monkeypatch):
    import releasegate.plans.snapshots as snapshots_module
    import releasegate.session as session_module

    inputs = QaInputs.from_directory(spark, sf001)
    expected = rows_of(ReleaseQa(inputs, TS).metrics)
    monkeypatch.setattr(snapshots_module, "NAMED_RELEASES", 1)
    monkeypatch.setattr(session_module.broadcast_if_small, "__defaults__", (10,))
    assert rows_of(ReleaseQa(inputs, TS).metrics) == expected


def test_one_bad_dataset_leaves_the_others_alone(spark, sf001):
    inputs = QaInputs.from_directory(spark, sf001)
    healthy = ReleaseQa(inputs, TS)
    bad = healthy.ready.filter(F.col("profile") == "plaid").orderBy("database", "schema").first()
    loader = inputs.store._loader

    def corrupt(name):
        frame = loader(name)
        if name != "pharmacy_events":
            return frame
        # Stands in for a damaged file that holds the rows of one dataset.
        hit = (F.col("database") == bad["database"]) & (F.col("schema") == bad["schema"])
        return frame.withColumn("fill_date", F.when(hit, F.raise_error(F.lit("FAILED_READ_FILE: bad block")).cast("date")).otherwise(F.col("fill_date")))

    qa = ReleaseQa(QaInputs(inputs.registry, inputs.history, SnapshotStore(spark, corrupt)), TS)
    dataset = (bad["database"], bad["schema"])
    assert {(r["database"], r["schema"]) for r in qa.read_errors.collect()} == {dataset}
    before = {(r["database"], r["schema"]): r["status"] for r in healthy.summary.collect()}
    after = {(r["database"], r["schema"]): r["status"] for r in qa.summary.collect()}
    assert after == before | {dataset: "QA_ERROR"}


def test_validation_reads_tag_columns_only(spark, sf001):
    qa = ReleaseQa(QaInputs.from_directory(spark, sf001), TS)
    qa.check_errors.collect()
    assert "_measured" not in vars(qa)


def test_one_check_reads_and_measures_nothing_else(run):
    _, qa = run
    part = qa.only("qa_date_range", "ht")
    plan = part.metrics_plan()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2
    assert "claim_id" not in plan and "encounter_key" not in plan
    measured = part.metrics.collect()
    assert measured and all(r["duplicate_rows"] is None and r["patient_count"] is None for r in measured)


def test_every_ready_dataset_has_a_duplicate_row(run):
    _, qa = run
    ready = {(r["database"], r["schema"]) for r in qa.ready.collect()}
    found = [(r["database"], r["schema"]) for r in qa.duplicate_report.collect()]
    assert sorted(found) == sorted(ready)


def _bucket(label):
    u = label.upper()
    if "NON_INPATIENT" in u and "SERVICE_DATE" in u:
        return "NON_INPATIENT SERVICE DATE"
    if "INPATIENT" in u and "DATE" in u:
        return "INPATIENT DATE"
    if ("SERVICE_LINE" in u or "SERVICE LINE" in u) and "DATE" in u:
        return "SERVICE LINE DATE"
    if "FILL_DATE" in u:
        return "RX FILL DATE"
    if "SERVICE_DATE" in u:
        return "SERVICE DATE"
    return None


def test_buckets_stale_and_regressions_match_rules(run):
    _, qa = run
    pairs = {}
    for r in qa.freshness_report.collect():
        bucket = _bucket(r["test"])
        side = "review" if "LATEST" in r["test"].upper() else "baseline" if "PREVIOUS" in r["test"].upper() else None
        if bucket is None or side is None:
            continue
        key = (r["database"], r["schema"], bucket)
        days = pairs.setdefault(key, {"review": None, "baseline": None})
        day = dt.date.fromisoformat(r["result"]) if r["result"] else None
        if day is not None and (days[side] is None or day > days[side]):
            days[side] = day
    got = {(r["database"], r["schema"], r["bucket"]): r for r in qa.freshness_buckets.collect()}
    assert set(got) == set(pairs)
    for k, days in pairs.items():
        assert (got[k]["review_day"], got[k]["baseline_day"]) == (days["review"], days["baseline"])
    stale = {(r["database"], r["schema"], r["table_name"]) for r in qa.stale_alerts.collect()}
    assert stale == {k for k, d in pairs.items() if d["review"] is not None and d["review"] == d["baseline"]}
    regress = {(r["database"], r["schema"], r["bucket"]): (r["regressed"], r["days_back"]) for r in qa.date_regressions.collect()}
    expected = {
        k: (d["review"] < d["baseline"], (d["baseline"] - d["review"]).days if d["review"] < d["baseline"] else 0)
        for k, d in pairs.items() if d["review"] is not None and d["baseline"] is not None
    }
    assert regress == expected


def test_drift_and_duplicate_alerts_match_rules(run):
    _, qa = run
    expected = set()
    for r in qa.release_deltas.collect():
        if r["version"] != "new":
            continue
        display = r["table_name"].replace("_", " ").strip()
        for metric, word, kind in (("row_delta_pct", "row", "ROW DELTA"), ("patient_delta_pct", "patient", "PATIENT DELTA")):
            p = r[metric]
            if p is not None and abs(p) > 2:
                expected.add((r["database"], r["schema"], f"{r['table_name']} {kind}",
                              f"{display} {word} delta > ±2% → {p:.2f}%"))
    table_of = {"pharmacy": "PHARMACY_EVENTS", "rx": "PHARMACY_EVENTS", "medical": "MEDICAL_EVENTS",
                "inpatient": "INPATIENT_EVENTS", "non_inpatient": "NON_INPATIENT_EVENTS", "headers": "MEDICAL_HEADERS"}
    for r in qa.duplicate_report.collect():
        for prefix, table in table_of.items():
            p = r[f"{prefix}_duplicate_percentage"]
            if p is not None and p > 0:
                expected.add((r["database"], r["schema"], f"{table} DUPLICATES", f"Duplicates detected -> {p:.2f}%"))
    got = {
        (r["database"], r["schema"], r["alert_type"], r["message"])
        for r in qa.alerts.collect() if not r["alert_type"].endswith("STALE")
    }
    assert got == expected


def test_a_damaged_file_is_an_error_row_and_other_failures_stop_the_run(spark, sf0001, scratch):
    inputs = QaInputs.from_directory(spark, sf0001)
    spark.read.parquet(f"{sf0001}/pharmacy_events.parquet").repartition(4).write.parquet(f"{scratch}/damaged")
    part = next(p for p in pathlib.Path(f"{scratch}/damaged").iterdir() if p.suffix == ".parquet")
    # The footer stays readable; everything before it is overwritten for the test.
    data = bytearray(part.read_bytes())
    data[4 : len(data) // 2] = b"\xff" * (len(data) // 2 - 4)
    part.write_bytes(data)
    part.with_name(f".{part.name}.crc").unlink()

    def with_pharmacy(frame):
        loader = inputs.store._loader
        return ReleaseQa(QaInputs(inputs.registry, inputs.history, SnapshotStore(spark, lambda name: frame if name == "pharmacy_events" else loader(name))), TS)

    frame = spark.read.parquet(f"{scratch}/damaged")
    assert {row["table"] for row in with_pharmacy(frame).read_errors.collect()} == {"PHARMACY_EVENTS"}
    broken = frame.withColumn("fill_date", F.raise_error(F.lit("no space left on device")).cast("date"))
    with pytest.raises(SPARK_FAILURES, match="no space left"):
        with_pharmacy(broken).metrics


def test_an_unreadable_combined_history_is_an_error_of_its_databases(spark, sf0001):
    registry = QaInputs.from_directory(spark, sf0001).registry
    history = read_run_history(spark, registry, runs=lambda: spark.read.parquet(f"{sf0001}/no_such_history"))
    databases = {row["Database"] for row in registry.collect()}
    assert {row["database"] for row in history.errors.collect()} == databases and history.runs.isEmpty()
    qa = ReleaseQa(QaInputs(registry, history, SnapshotStore.parquet(spark, sf0001)), TS)
    assert {row["status"] for row in qa.summary.collect()} == {"ERROR"}
