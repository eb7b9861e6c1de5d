"""Whole-table measures agree with each other; the sketch stays in bounds."""

import pytest

from releasegate import jobs
from tests.helpers import rows_of

KEY = ["table_name", "database", "schema", "release"]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_snapshot_metrics_agree_with_single_measures(spark, which, request):
    d = request.getfixturevalue(which)
    metrics = {tuple(r[k] for k in KEY): r for r in jobs.snapshot_metrics(spark, d).collect()}
    volumes = {}
    for job in (jobs.patient_volume, jobs.token_volume, jobs.row_volume):
        for r in job(spark, d).collect():
            volumes[tuple(r[k] for k in KEY)] = (r["row_count"], r["patient_count"])
    for k, (rows, patients) in volumes.items():
        assert (metrics[k]["row_count"], metrics[k]["patient_count"]) == (rows, patients), k
    for k, m in metrics.items():
        if k not in volumes:
            assert m["patient_count"] is None, k
    dates = {tuple(r[k] for k in KEY): r["max_date"] for r in jobs.max_event_date(spark, d).collect()}
    for k, m in metrics.items():
        assert m["max_date"] == dates.get(k), k
    rates = {tuple(r[k] for k in KEY): r for r in jobs.duplicate_rate(spark, d).collect()}
    for k, m in metrics.items():
        r = rates.get(k)
        assert (m["duplicate_rows"], m["duplicate_percentage"]) == (
            (r["duplicate_rows"], r["duplicate_percentage"]) if r else (None, None)
        ), k


def test_sketch_within_bounds_and_exact_when_small(spark, sf001):
    exact = {}
    for job in (jobs.patient_volume, jobs.token_volume):
        for r in job(spark, sf001).collect():
            exact[tuple(r[k] for k in KEY)] = (r["row_count"], r["patient_count"])
    approx = {tuple(r[k] for k in KEY): r for r in jobs.approx_patient_volume(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for k, (rows, patients) in exact.items():
        a = approx[k]
        assert a["row_count"] == rows
        if patients <= 1000:
            assert a["patient_estimate"] == patients
        else:
            assert abs(a["patient_estimate"] - patients) <= 0.05 * patients


def test_suite_columns(spark, sf0001):
    assert jobs.plaid_duplicates(spark, sf0001).columns == [
        "database", "schema", "pharmacy_duplicate_rows", "pharmacy_total_rows", "pharmacy_duplicate_percentage",
        "medical_duplicate_rows", "medical_total_rows", "medical_duplicate_percentage",
    ]
    assert jobs.krd_duplicates(spark, sf0001).columns[2::3] == [
        "rx_duplicate_rows", "inpatient_duplicate_rows", "non_inpatient_duplicate_rows",
    ]
    assert jobs.ht_duplicates(spark, sf0001).columns[2::3] == ["pharmacy_duplicate_rows", "headers_duplicate_rows"]
    volume = jobs.plaid_volume(spark, sf0001)
    assert volume.columns == [
        "database", "schema", "table_name", "version", "row_count", "row_delta", "row_delta_pct",
        "patient_count", "patient_delta", "patient_delta_pct",
    ]
    assert rows_of(volume) == rows_of(volume.orderBy("database"))


def test_manifest_coverage_matches_brute_force(spark, sf001):
    import duckdb

    from releasegate.plans.profiles import SHIPPED
    from releasegate.sources.snapshots import source_of
    from tests import brute

    known = {t.name for p in SHIPPED.values() for t in p.tables}
    con = duckdb.connect()
    present = set()
    for table in known:
        source, shared = source_of(table)
        where = f"WHERE table_name = '{table}'" if shared else ""
        for db, sc, rel in con.execute(
            f"SELECT DISTINCT database, schema, release FROM read_parquet('{sf001}/{source}.parquet') {where}"
        ).fetchall():
            present.add((table, db, sc, rel))
    registry = con.execute(f"SELECT DISTINCT Database, Schema FROM read_parquet('{sf001}/qa_registry.parquet')").fetchall()
    schemas = {}
    for db, sc in registry:
        schemas.setdefault(db, set()).add(sc)
    expected = set()
    for db, cohort, info in con.execute(
        f"SELECT database, cohort_id, table_info FROM read_parquet('{sf001}/cohort_runs.parquet')"
    ).fetchall():
        for pos, name in enumerate(brute.names(info), start=1):
            suffix = brute.table_suffix(name)
            if suffix is None:
                continue
            table = name[: -len(suffix) - 1]
            if table not in known:
                continue
            for sc in schemas.get(db, ()):
                expected.add((db, sc, cohort, pos, table, suffix, (table, db, sc, suffix) in present))
    got = {tuple(r) for r in jobs.manifest_coverage(spark, sf001).collect()}
    assert got == expected


def test_release_drift_trend_summarises_backfill(spark, sf0001):
    deltas = [r for r in jobs.release_history_backfill(spark, sf0001).collect() if r["version"] == "new"]
    trend = {(r["database"], r["schema"], r["table_name"]): r for r in jobs.release_drift_trend(spark, sf0001).collect()}
    groups = {}
    for r in deltas:
        groups.setdefault((r["database"], r["schema"], r["table_name"]), []).append(r)
    assert set(trend) == set(groups)
    for k, rows in groups.items():
        t = trend[k]
        assert t["release_pairs"] == len(rows)
        pcts = [abs(r["row_delta_pct"]) for r in rows if r["row_delta_pct"] is not None]
        assert t["max_abs_row_delta_pct"] == (max(pcts) if pcts else None)
        assert t["row_alert_pairs"] == sum(p > 2 for p in pcts)
        if pcts:
            peak = [r["review_release"] for r in rows if r["row_delta_pct"] is not None and abs(r["row_delta_pct"]) == max(pcts)]
            assert t["peak_row_release"] == max(peak)
