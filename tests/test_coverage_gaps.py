"""Claims outside coverage against day-by-day comparison."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from releasegate.plans.coverage_gaps import claims_outside_coverage
from releasegate.plans.run import QaInputs, ReleaseQa
from tests.helpers import built_inputs

DAY = dt.date(2024, 1, 1)
CLAIM = "database string, schema string, release string, pharmacy_event_id string, patient_id string, fill_date date"
PATIENT = (
    "database string, schema string, release string, table_name string, patient_id string, patient_token_1 string, "
    "patient_token_2 string, coverage_start date, coverage_end date"
)


def test_equals_comparison_by_day(spark):
    rng = random.Random(2)
    day = lambda low, high: DAY + dt.timedelta(days=rng.randint(low, high))
    maybe = lambda value, share: None if rng.random() < share else value
    patients = ["p0", "p1", "p2", "p3", "p4", "p5", "placeholder", None]
    claims = [("D", "S", r, maybe(f"e{i % 60}", 0.1), rng.choice(patients), maybe(day(-5, 70), 0.1)) for i in range(400) for r in ("1", "2")]
    claims += claims[:40] + [("D", "S", "2", "far", "p1", dt.date(9999, 12, 31))]
    spans = [("D", "S", rng.choice("12"), rng.choice(["PATIENT_ENROLLMENT", "PATIENT_GEOGRAPHY"]), rng.choice(patients[:6]), None, None, day(0, 60), None) for _ in range(60)]
    # Mostly short spans; some end before they start, some are open to one side.
    spans = [(*s[:7], maybe(s[7], 0.03), maybe(s[7] + dt.timedelta(days=rng.randint(-2, 6)), 0.03)) for s in spans] + [("D", "S", "2", "PATIENT_ENROLLMENT", "p9", None, None, None, None)]
    tables = {"pharmacy_events": spark.createDataFrame(claims, CLAIM), "patient_records": spark.createDataFrame(spans, PATIENT)}
    inputs = built_inputs(spark, tables)

    covered = {}
    for _, _, release, table, patient, _, _, start, end in spans:
        if release == "2" and table == "PATIENT_ENROLLMENT" and (start is None or end is None or start <= end):
            covered.setdefault(patient, []).append((start or dt.date.min, end or dt.date.max))
    expected = Counter()
    for _, _, release, event, patient, filled in claims:
        if release == "2" and filled and patient in covered:
            away = min(max((start - filled).days, (filled - end).days, 0) for start, end in covered[patient])
            if away:
                expected[event, patient, filled, away] += 1
    found = claims_outside_coverage(ReleaseQa(inputs)).collect()
    assert {(r.event_id, r.patient_id, r.event_date, r.days_outside): r.row_count for r in found} == expected
    assert len(found) == len(expected) > 50 and {r.table_name for r in found} == {"PHARMACY_EVENTS"}


def test_patients_told_by_tokens(spark, sf0001):
    found = claims_outside_coverage(ReleaseQa(QaInputs.from_directory(spark, sf0001)))
    assert found.filter(F.col("patient_id").isNotNull() & F.coalesce("patient_token_1", "patient_token_2").isNotNull()).isEmpty()
    assert not found.filter(F.col("table_name") == "PHARMACY").isEmpty()
