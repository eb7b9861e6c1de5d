"""Checks on small built inputs, properties and plan shape."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from releasegate.functions.numbers import pct
from releasegate.operators.checks import (
    MeasureSpec,
    duplicate_rate,
    fused_metrics,
    max_event_date,
    measure_rows,
    release_deltas,
    split_measure_rows,
    volume,
)

TAGS = "table_name string, database string, schema string, release string"


def _frame(spark, cols, rows):
    full = [("T", "D", "S", "R") + tuple(r) for r in rows]
    return spark.createDataFrame(full, f"{TAGS}, {cols}")


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_duplicate_fixture(spark):
    rows = [("e1", "p1")] * 3 + [(None, None)] * 2 + [("e1", "p2"), ("e2", "p1"), ("e3", "p3")]
    df = _frame(spark, "event_id string, patient_id string", rows)
    r = _one(duplicate_rate(df, ("event_id", "patient_id")))
    assert (r["duplicate_rows"], r["total_rows"], r["duplicate_percentage"]) == (5, 8, 62.5)
    spec = MeasureSpec(("event_id", "patient_id"), ("patient_id",), ())
    m = _one(fused_metrics(measure_rows(df, spec)))
    assert (m["duplicate_rows"], m["row_count"], m["duplicate_percentage"], m["patient_count"]) == (5, 8, 62.5, 3)


def test_duplicate_rates_near_threshold(spark):
    for total, expected in ((40000, 0.01), (40001, 0.0)):
        df = spark.range(total - 1).select(
            F.lit("T").alias("table_name"), F.lit("D").alias("database"), F.lit("S").alias("schema"),
            F.lit("R").alias("release"), F.col("id").cast("string").alias("event_id"),
        ).unionByName(
            spark.createDataFrame([("T", "D", "S", "R", "0")], f"{TAGS}, event_id string")
        )
        r = _one(duplicate_rate(df, ("event_id",)))
        assert (r["duplicate_rows"], r["total_rows"], r["duplicate_percentage"]) == (2, total, expected)


def test_no_duplicates_and_empty(spark):
    df = _frame(spark, "event_id string", [("a",), ("b",), ("c",)])
    r = _one(duplicate_rate(df, ("event_id",)))
    assert (r["duplicate_rows"], r["duplicate_percentage"]) == (0, 0.0)
    empty = spark.createDataFrame([], f"{TAGS}, event_id string")
    assert duplicate_rate(empty, ("event_id",)).count() == 0


def test_token_patients_count_nulls_as_values(spark):
    rows = [("a", "b"), ("a", "b"), ("b", "a"), ("a", None), (None, "a"), (None, None)]
    df = _frame(spark, "t1 string, t2 string", rows)
    r = _one(volume(measure_rows(df, MeasureSpec((), ("t1", "t2"), ()))))
    assert (r["row_count"], r["patient_count"]) == (6, 5)
    ids = _one(volume(measure_rows(df, MeasureSpec((), ("t1",), ()))))
    assert ids["patient_count"] == 2


def test_first_present_date_not_greatest(spark):
    d = dt.date
    rows = [(d(2024, 1, 10), d(2024, 3, 1), None), (None, None, d(2024, 1, 20)), (None, None, None)]
    df = _frame(spark, "service_to date, service_from date, date_of_service date", rows)
    spec = MeasureSpec((), (), ("service_to", "service_from", "date_of_service"))
    assert _one(max_event_date(measure_rows(df, spec)))["max_date"] == d(2024, 1, 20)
    none = _frame(spark, "service_to date, service_from date, date_of_service date", [(None, None, None)])
    assert _one(max_event_date(measure_rows(none, spec)))["max_date"] is None


def test_timestamps_cut_to_day(spark):
    rows = [(dt.datetime(2024, 1, 31, 23, 59, 59),), (dt.datetime(2024, 1, 2, 1, 0, 0),)]
    df = _frame(spark, "fill_date timestamp", rows)
    spec = MeasureSpec((), (), ("fill_date",))
    assert _one(max_event_date(measure_rows(df, spec)))["max_date"] == dt.date(2024, 1, 31)


def test_pct_rounding(spark):
    cases = [(400, 20000, 2.0), (401, 20000, 2.01), (-401, 20000, -2.01), (2004, 100000, 2.0),
             (23, 160, 14.38), (-5, 5, -100.0), (5, 0, None), (5, None, None), (25953, 60000, 43.26)]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n long, d long")
    got = [r["p"] for r in df.select(pct("n", "d").alias("p")).collect()]
    assert got == [e for _, _, e in cases]


def test_release_deltas_fixture(spark):
    vols = spark.createDataFrame(
        [("T", "D", "S", "new", 183, 20), ("T", "D", "S", "old", 160, None),
         ("U", "D", "S", "new", 0, 0), ("U", "D", "S", "old", 5, 5),
         ("V", "D", "S", "new", 5, 5), ("V", "D", "S", "old", 0, 0),
         ("W", "D", "S", "new", 7, 7)],
        f"{TAGS}, row_count long, patient_count long",
    )
    pairs = spark.createDataFrame(
        [("D", "S", t, "new", "old") for t in "TUVW"],
        "database string, schema string, table_name string, review_suffix string, baseline_suffix string",
    )
    out = {(r["table_name"], r["version"]): r for r in release_deltas(pairs, vols).collect()}
    assert set(out) == {(t, v) for t in "TUV" for v in ("new", "previous")}
    assert (out[("T", "new")]["row_delta"], out[("T", "new")]["row_delta_pct"]) == (23, 14.38)
    assert out[("T", "new")]["patient_delta_pct"] is None
    assert out[("U", "new")]["row_delta_pct"] == -100.0
    assert out[("V", "new")]["row_delta_pct"] is None
    assert out[("T", "previous")]["row_delta"] is None


def test_equal_releases_have_zero_drift(spark):
    vols = spark.createDataFrame([("T", "D", "S", "r1", 10, 4)], f"{TAGS}, row_count long, patient_count long")
    pairs = spark.createDataFrame(
        [("D", "S", "T", "r1", "r1")],
        "database string, schema string, table_name string, review_suffix string, baseline_suffix string",
    )
    new = [r for r in release_deltas(pairs, vols).collect() if r["version"] == "new"][0]
    assert (new["row_delta"], new["row_delta_pct"], new["patient_delta_pct"]) == (0, 0.0, 0.0)


def test_split_spec_matches_direct_counts(spark):
    rows = [("c1", "a", "b"), ("c1", "a", "c"), ("c2", "a", "b"), ("c3", None, None), ("c3", None, None)]
    df = _frame(spark, "claim_id string, t1 string, t2 string", rows)
    spec = MeasureSpec(("claim_id",), ("t1", "t2"), ())
    parts = split_measure_rows(df, spec)
    assert len(parts) == 2
    m = _one(fused_metrics(parts[0].unionByName(parts[1]), merge=True))
    assert (m["row_count"], m["duplicate_rows"], m["patient_count"]) == (5, 4, 3)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["e1", "e2", "e3", None]), st.sampled_from(["p1", "p2", None])), max_size=30))
def test_duplicate_law_and_order_independence(spark, rows):
    df = _frame(spark, "event_id string, patient_id string", rows)
    spec = MeasureSpec(("event_id", "patient_id"), ("patient_id",), ())
    out = fused_metrics(measure_rows(df, spec)).collect()
    if not rows:
        assert out == []
        return
    (m,) = out
    keys = {}
    for r in rows:
        keys[r] = keys.get(r, 0) + 1
    dup = sum(n for n in keys.values() if n > 1)
    assert m["duplicate_rows"] == dup
    assert dup == 0 or 2 <= dup <= len(rows)
    assert m["patient_count"] == len({p for _, p in rows if p is not None})
    shuffled = fused_metrics(measure_rows(df.repartition(3).orderBy(F.rand(7)), spec)).collect()[0]
    assert shuffled == m


def test_fused_plan_scans_once_without_python(spark, sf001):
    src = spark.read.parquet(f"{sf001}/pharmacy_events.parquet").withColumn("table_name", F.lit("PHARMACY_EVENTS"))
    spec = MeasureSpec(("pharmacy_event_id", "patient_id"), ("patient_id",), ("fill_date",))
    plan = fused_metrics(measure_rows(src, spec))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "paid_amount" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_keys_of_many_columns(spark):
    columns = ("a", "b", "c", "d", "e")
    rows = [("x", 1, None, "null", None), ("x", 1, None, "null", None), ("x", 1, None, None, "null"), ("x", 1, "y", "z", "w"), ("x", 1, "y", "z", "v")]
    frame = spark.createDataFrame([("T", "D", "S", "R", *r) for r in rows], "table_name string, database string, schema string, release string, a string, b int, c string, d string, e string")
    found = fused_metrics(measure_rows(frame, MeasureSpec(columns, columns[:4]))).first()
    assert (found["duplicate_rows"], found["patient_count"]) == (2, 3)


def test_groups_hold_the_patient_once(spark):
    frame = _frame(spark, "event_id string, patient_id string", [("e", "p"), ("e", "p"), ("e", None), ("e", None), ("e", "q")])
    rows = measure_rows(frame, MeasureSpec(("event_id", "patient_id"), ("patient_id",)))
    assert {(tuple(r.grp), r.patient and r.patient.p1) for r in rows.collect()} == {(("e", None, None), p) for p in ("p", "q", None)}
    found = _one(fused_metrics(rows))
    assert (found["row_count"], found["duplicate_rows"], found["patient_count"]) == (5, 4, 2)
