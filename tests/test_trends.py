"""Drift and run-out over a dataset's releases, against plain Python on built rows."""

import datetime as dt
import random
import statistics
from fractions import Fraction

import pytest

from releasegate.plans.trends import expected_final_claims, unusual_drift

DELTAS = "database string, schema string, table_name string, version string, review_release string, row_delta_pct double, patient_delta_pct double"
CALENDAR = "database string, release string, released_at timestamp, release_order int"
RUNOUT = "database string, schema string, table_name string, release string, event_month date, row_count bigint"


def test_unusual_drift_equals_its_definition(spark):
    rng = random.Random(1)
    series = {
        "steady": [(4.0, 4.0)] * 9, "jump": [(1.0, 0.5)] * 5 + [(9.0, None)] + [(1.0, 0.5)] * 3,
        "edge": [(1.0, 1.0), (1.0, 1.0), (1.0, 1.0), (3.0, 3.01), (-1.0, -1.01)], "short": [(1.0, 50.0)] * 2,
        "noise": [(round(rng.gauss(0, 3), 2), rng.choice([None, round(rng.gauss(5, 1), 2)])) for _ in range(25)],
    }
    deltas = [("D", "S", t, v, f"r{i}", rows, patients) for t, values in series.items() for i, (rows, patients) in enumerate(values) for v in ("new", "previous")]
    # Names of releases don't tell their order.
    calendar = [("D", f"r{i}", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), i + 1) for i in range(25)]
    found = {(r.table_name, r.measure, r.review_release): tuple(r)[5:] for r in unusual_drift(spark.createDataFrame(deltas, DELTAS), spark.createDataFrame(calendar, CALENDAR)).collect()}
    expected = {}
    for table, values in series.items():
        for place, measure in enumerate(("rows", "patients")):
            earlier = []
            for i, value in enumerate(v[place] for v in values):
                if value is None:
                    continue
                exact, result = Fraction(str(value)), (None, None, None)
                if len(earlier) >= 3:
                    middle = statistics.median(earlier)
                    spread = statistics.median(abs(x - middle) for x in earlier)
                    result = (float(middle), float(spread), abs(exact - middle) > 2 and abs(exact - middle) > 3 * spread)
                expected[table, measure, f"r{i}"] = (value, *result)
                earlier.append(exact)
    assert found == expected
    assert not any(found["steady", "rows", f"r{i}"][3] for i in range(9)) and found["jump", "rows", "r5"][3]
    assert not found["edge", "rows", "r3"][3] and found["edge", "patients", "r3"][3]


def test_expected_claims_of_a_hand_worked_triangle(spark):
    month = lambda m: dt.date(2024, m, 1)
    # February has two releases, of which the later counts; April has none.
    calendar = [("D", name, dt.datetime(2024, m, d), i) for i, (name, m, d) in enumerate([("a", 1, 31), ("x", 2, 1), ("b", 2, 28), ("c", 3, 30), ("e", 5, 30)], 1)]
    counts = {
        ("a", 1): 10, ("x", 1): 99, ("b", 1): 20, ("b", 2): 30, ("c", 1): 22, ("c", 2): 45, ("c", 3): 8,
        ("e", 1): 22, ("e", 2): 50, ("e", 3): 30, ("e", 5): 4, ("e", 6): 7, ("b", None): 5, ("e", None): 5,
    }
    rows = [("D", "S", "T", release, m and month(m), n) for (release, m), n in counts.items()] + [("D", "S", "T", "e", month(4), 0)]
    found = expected_final_claims(spark.createDataFrame(rows, RUNOUT), spark.createDataFrame(calendar, CALENDAR)).collect()
    # From age 0 to 1: January 10 to 20, February 30 to 45. From 1 to 2: January 20 to 22.
    first, second = (20 + 45) / (10 + 30), 22 / 20
    expected = {5: (0, 4, first * second), 3: (2, 30, 1.0), 2: (3, 50, 1.0), 1: (4, 22, 1.0)}
    assert {r.event_month.month: (r.age_months, r.row_count, pytest.approx(r.completion_factor)) for r in found} == expected
    assert all(r.release == "e" and r.expected_rows == pytest.approx(r.row_count * r.completion_factor) for r in found)
