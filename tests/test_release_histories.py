"""Histories over many releases, likely keys and patients with new ids, against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from releasegate.plans import likely_keys as key_search
from releasegate.plans.alert_history import alert_history, numbered_pairs, pair_alerts
from releasegate.plans.claim_history import claim_history, release_places, restore_release
from releasegate.plans.likely_keys import likely_keys
from releasegate.plans.refresh import refresh_metrics
from releasegate.plans.reissued import patient_traces, reissued_patients
from releasegate.plans.run import QaInputs, ReleaseQa
from tests.helpers import built_inputs, normalize, rows_of

TAGS = "database string, schema string, release string"


def test_any_release_can_be_restored(spark):
    rng = random.Random(5)
    contents = [(f"e{i}", rng.choice([0.0, float("nan"), None, 2.5]), rng.choice([["a"], ["a", "b"], None])) for i in range(12)]
    releases = ["r9", "r1", "r5", "r3", "late", "also late"]
    rows = [("D", s, r, *rng.choice(contents)) for s in ("S", "T") for r in releases for _ in range(30) if (s, r) != ("T", "r5")]
    frame = spark.createDataFrame(rows, f"{TAGS}, event_id string, amount double, codes array<string>")
    calendar = spark.createDataFrame([("D", r, i) for i, r in enumerate(releases[:4], 1)], "database string, release string, release_order int")
    places = release_places(frame, calendar)
    order = {s: [r for r in ["r9", "r1", "r5", "r3", "also late", "late"] if (s, r) != ("T", "r5")] for s in ("S", "T")}
    assert {(r.schema, r.release, r.place) for r in places.collect()} == {(s, r, i) for s, own in order.items() for i, r in enumerate(own, 1)}
    history = claim_history(frame, places).cache()
    for schema, own in order.items():
        for release in own:
            restored = restore_release(history, places, "D", schema, release)
            assert rows_of(restored) == sorted((tuple(map(normalize, r[3:])) for r in rows if r[1:3] == (schema, release)), key=repr)
    # No two runs of the same content and count adjoin.
    runs = defaultdict(list)
    for r in history.collect():
        runs[repr(r[:5]), r.row_count].append((r.first_place, r.last_place))
    assert all(a[1] + 1 < b[0] for own in runs.values() for a, b in zip(sorted(own), sorted(own)[1:]))
    with pytest.raises(LookupError):
        restore_release(history, places, "D", "S", "none")


def test_states_of_alerts(spark):
    raised = {"A": [1, 2, 4], "B": [3, 4], "C": [2], "D": [1, 2, 3, 4]}
    alerts = spark.createDataFrame([("D", "S", f"r{p}", t, f"{t}{p}") for t, at in raised.items() for p in at], "database string, schema string, review_release string, alert_type string, message string")
    pairs = spark.createDataFrame([("D", "S", f"r{p}", f"r{p - 1}", p) for p in range(1, 5)], "database string, schema string, review_release string, baseline_release string, pair int")
    found = {(r.alert_type, r.review_release): (r.baseline_release, r.state, r.open_since, r.message) for r in alert_history(alerts, pairs).collect()}
    assert found == {
        ("A", "r1"): ("r0", "new", "r1", "A1"), ("A", "r2"): ("r1", "open", "r1", "A2"), ("A", "r3"): ("r2", "gone", "r1", None), ("A", "r4"): ("r3", "new", "r4", "A4"),
        ("B", "r3"): ("r2", "new", "r3", "B3"), ("B", "r4"): ("r3", "open", "r3", "B4"), ("C", "r2"): ("r1", "new", "r2", "C2"), ("C", "r3"): ("r2", "gone", "r2", None),
        ("D", "r1"): ("r0", "new", "r1", "D1"), ("D", "r2"): ("r1", "open", "r1", "D2"), ("D", "r3"): ("r2", "open", "r1", "D3"), ("D", "r4"): ("r3", "open", "r1", "D4"),
    }


def test_alerts_of_a_pair_equal_those_of_its_run(spark, sf0001):
    inputs = QaInputs.from_directory(spark, sf0001)
    run = ReleaseQa(inputs)
    pairs = numbered_pairs(inputs).select("database", "schema", F.col("review_release").alias("review_suffix"), F.col("baseline_release").alias("baseline_suffix"))
    same = run.ready.join(pairs, ["database", "schema", "review_suffix", "baseline_suffix"]).select("database", "schema", F.col("review_suffix").alias("review_release"))
    columns = ["database", "schema", "alert_type", "message"]
    expected = run.alerts.join(same, ["database", "schema"], "left_semi")
    assert rows_of(pair_alerts(inputs).join(same, ["database", "schema", "review_release"], "left_semi"), columns) == rows_of(expected, columns) != []


def test_likely_keys_equal_exhaustive_search(spark):
    rng = random.Random(3)
    names = ["pharmacy_event_id", "patient_id", "fill_date", "ndc_code"]
    rows = [(f"e{i // 3}", rng.choice([f"p{i % 3}", f"p{i % 3}", None]) if i < 6 else f"p{i % 3}", dt.date(2024, 1, 1 + i % 3), rng.choice("AB")) for i in range(900)]
    frame = spark.createDataFrame([("D", "S", "2", *r) for r in rows + rows[:100]], f"{TAGS}, pharmacy_event_id string, patient_id string, fill_date date, ndc_code string")
    distinct, keys = list(dict.fromkeys(rows)), {}
    for size in range(1, 5):
        for columns in combinations(range(4), size):
            if not any(set(key) <= set(columns) for key in keys):
                times = Counter(tuple(r[c] for c in columns) for r in distinct)
                unique = sum(n == 1 for n in times.values())
                if 100 * unique >= 99 * len(distinct):
                    keys[columns] = round(100 * unique / len(distinct), 2)
    found = likely_keys(ReleaseQa(built_inputs(spark, {"pharmacy_events": frame}))).collect()
    assert {(r.key_columns, r.unique_pct) for r in found} == {(", ".join(names[c] for c in key), share) for key, share in keys.items()} and len(keys) == 2


def test_key_search_counts_most_column_sets_only_in_part(spark, monkeypatch):
    rows = [("D", "S", "2", f"e{i}", f"p{i % 40}", dt.date(2024, 1, 1 + i % 8), f"n{i // 40}") for i in range(800)]
    frame = spark.createDataFrame(rows, f"{TAGS}, pharmacy_event_id string, patient_id string, fill_date date, ndc_code string")
    counted, repeated = {True: set(), False: set()}, key_search._repeated

    def recorded(hashed, tried, first):
        counted[first] |= set().union(*tried.values())
        return repeated(hashed, tried, first)

    monkeypatch.setattr(key_search, "_repeated", recorded)
    found = likely_keys(ReleaseQa(built_inputs(spark, {"pharmacy_events": frame}))).collect()
    assert {tuple(r) for r in found} == {("PHARMACY_EVENTS", "pharmacy_event_id", 100.0), ("PHARMACY_EVENTS", "patient_id, ndc_code", 100.0)}
    assert {("patient_id",), ("ndc_code",), ("fill_date", "ndc_code")} <= counted[True] - counted[False]
    assert {("pharmacy_event_id",), ("patient_id", "ndc_code")} <= counted[False] <= counted[True]


def test_patients_with_new_ids(spark):
    rng = random.Random(8)
    rows = []
    for p in range(120):
        # Everybody got drug A on the first day.
        traces = {(dt.date(2024, 1, 1), "A"), *((dt.date(2024, 1, rng.randint(1, 9)), rng.choice("ABC")) for _ in range(rng.randint(0, 8)))}
        for release in "12":
            name = f"new{p}" if release == "2" and p % 3 == 0 else f"p{p}"
            kept = [t for t in traces if rng.random() < 0.85]
            rows += [("D", "S", release, "e", name, *t) for t in kept * 2] + [("D", "S", release, "e", None, *t) for t in kept[:1]]
    frame = spark.createDataFrame(rows, f"{TAGS}, pharmacy_event_id string, patient_id string, fill_date date, ndc_code string")
    own = {r: defaultdict(set) for r in "12"}
    for _, _, release, _, patient, *trace in rows:
        if patient:
            own[release][patient].add(tuple(trace))
    old, new = ({p: t for p, t in own[a].items() if p not in own[b]} for a, b in ("12", "21"))
    expected = {(a, b, len(x & y), len(x & y) / len(x | y)) for a, x in old.items() for b, y in new.items() if len(x & y) >= 3 and 2 * len(x & y) >= len(x | y)}
    found = reissued_patients(patient_traces(ReleaseQa(built_inputs(spark, {"pharmacy_events": frame})))).collect()
    assert {tuple(r)[2:] for r in found} == expected and len(found) == len(expected) > 20


def test_refresh_measures_only_what_changed(spark, scratch):
    registry = built_inputs(spark, {}).registry
    day = dt.date(2024, 1, 1)

    def deliver(release, claims):
        frame = spark.createDataFrame(claims, "pharmacy_event_id string, patient_id string, fill_date date")
        frame.write.mode("overwrite").parquet(f"{scratch}/tables/database=D/schema=S/table=PHARMACY_EVENTS_{release}")

    def measured(kept, run):
        refresh_metrics(spark, f"{scratch}/tables", registry, kept, run).write.parquet(f"{scratch}/kept/{run}")
        kept = spark.read.parquet(f"{scratch}/kept/{run}")
        return kept, {r.release: (r.row_count, r.patient_count, r.duplicate_rows, r.measured_in) for r in kept.collect()}

    deliver("1", [("a", "p", day), ("a", "p", day), ("b", None, day)])
    deliver("2", [("a", "p", day)])
    kept, found = measured(None, 1)
    assert found == {"1": (3, 1, 2, 1), "2": (1, 1, 0, 1)}
    kept, found = measured(kept, 2)
    assert found == {"1": (3, 1, 2, 1), "2": (1, 1, 0, 1)}
    deliver("2", [("a", "p", day), ("c", "q", day)])
    deliver("3", [("a", "p", day)])
    assert measured(kept, 3)[1] == {"1": (3, 1, 2, 1), "2": (2, 2, 0, 3), "3": (1, 1, 0, 3)}


def test_refresh_shuffles_a_number_for_each_snapshot(spark, scratch):
    registry = built_inputs(spark, {}).registry
    day = dt.date(2024, 1, 1)
    expected = {}
    for schema in "ST":
        for release in range(1, 4):
            claims = [(f"e{i % (4 * release)}", f"p{i % release}" if i % 4 else None, day) for i in range(6 * release)]
            frame = spark.createDataFrame(claims, "pharmacy_event_id string, patient_id string, fill_date date")
            frame.write.parquet(f"{scratch}/tables/database=D/schema={schema}/table=PHARMACY_EVENTS_{release}")
            expected[schema, str(release)] = (len(claims), len({p for _, p, _ in claims if p}), sum(claims.count(c) > 1 for c in claims))
    found = refresh_metrics(spark, f"{scratch}/tables", registry, None, 1)
    assert {(r.schema, r.release): (r.row_count, r.patient_count, r.duplicate_rows) for r in found.collect()} == expected
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line and "patient#" in line]
    assert shuffles and not any(tag in line for line in shuffles for tag in ("table_name#", "database#", "release#"))
