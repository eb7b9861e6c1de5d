"""Causes of drift, shifted values and patient turnover against plain Python on built rows."""

import datetime as dt
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from releasegate.plans.backfill import release_calendar
from releasegate.plans.causes import drift_causes, value_shift
from releasegate.plans.run import ReleaseQa
from releasegate.plans.turnover import patient_summaries, patient_turnover
from tests.helpers import built_inputs

TAGS = "database string, schema string, release string"
CLAIM = f"{TAGS}, pharmacy_event_id string, patient_id string, fill_date date, ndc_code string, days_supply int, quantity_dispensed double, paid_amount double"


def _claims(rng, release, count, drugs):
    for i in range(count):
        day = dt.date(2023, rng.randint(1, 12), 5)
        yield ("D", "S", release, f"e{i}", f"p{i % 90}", rng.choice([day, day, None]), rng.choice(drugs), rng.choice([30, 90, None]), rng.choice([1.0, float("nan"), None]), round(rng.lognormvariate(3, 1), 2))


@pytest.mark.parametrize("grows", [True, False])
def test_causes_of_drift(spark, grows):
    rng = random.Random(7)
    small, large = list(_claims(rng, "1" if grows else "2", 300, ["A", "B", None])), list(_claims(rng, "2" if grows else "1", 380, ["A", "B", None, "CULPRIT"]))
    found = drift_causes(ReleaseQa(built_inputs(spark, {"pharmacy_events": spark.createDataFrame(small + large, CLAIM)}))).collect()
    counts, totals = Counter(), Counter()
    for row in small + large:
        totals[row[2]] += 1
        for column, value in (("ndc_code", row[6]), ("days_supply", None if row[7] is None else str(row[7])), ("event_month", row[5] and str(row[5].replace(day=1)))):
            counts[column, value, row[2]] += 1
    excess = {(c, v): counts[c, v, "2"] - Decimal(counts[c, v, "1"] * totals["2"]) / totals["1"] for c, v, _ in counts}
    ranks = {k: 1 + sum(other > x if grows else other < x for other in excess.values()) for k, x in excess.items()}
    expected = {
        (*k, counts[*k, "2"], counts[*k, "1"], float(excess[k].quantize(Decimal("0.01"), ROUND_HALF_UP)), rank) for k, rank in ranks.items() if rank <= 10
    }
    assert {tuple(r)[3:] for r in found} == expected and len(found) == len(expected)
    assert next(r for r in found if r.cause_rank == 1).value == "CULPRIT"


def test_shifted_values(spark):
    rng = random.Random(9)
    before, after = list(_claims(rng, "1", 3000, ["A"])), list(_claims(rng, "2", 3000, ["A"]))
    # The amounts of the second release are a third higher; one claim is repeated.
    after = [(*row[:9], row[9] * 4 / 3) for row in after] + [(*after[0][:9], 1.0)]
    found = {r.measure: r for r in value_shift(ReleaseQa(built_inputs(spark, {"pharmacy_events": spark.createDataFrame(before + after, CLAIM)}))).collect()}
    assert set(found) == {"days_supply", "quantity_dispensed", "paid_amount", "delay_days"}

    def delays(rows, first):
        # Both releases hold the same claims, so all came with the first of them.
        return [(first - row[5]).days for row in rows if row[5]]

    columns = {"days_supply": 7, "quantity_dispensed": 8, "paid_amount": 9}
    for measure, row in found.items():
        if measure == "delay_days":
            sides = [delays(rows, dt.date(2024, 1, 1)) for rows in (after, before)]
        else:
            sides = [[r[columns[measure]] for r in rows if r[columns[measure]] is not None and r[columns[measure]] == r[columns[measure]]] for rows in (after, before)]
        assert (row.review_values, row.baseline_values) == tuple(map(len, sides))
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        exact = max(abs(share(sides[0], x) - share(sides[1], x)) for x in set(sides[0] + sides[1]))
        assert row.distance == pytest.approx(exact, abs=0.02)
        for median, values in zip((row.review_median, row.baseline_median), sides, strict=True):
            assert share(values, median) >= 0.49 and sum(v >= median for v in values) / len(values) >= 0.49


def test_a_measure_without_values_on_one_side(spark):
    rows = [("D", "S", r, "e", "p", None, "A", None if r == "1" else 3, None, 1.0) for r in "12"]
    found = {r.measure: tuple(r)[4:] for r in value_shift(ReleaseQa(built_inputs(spark, {"pharmacy_events": spark.createDataFrame(rows, CLAIM)}))).collect()}
    assert found["days_supply"] == (1, 0, 3.0, None, None) and found["quantity_dispensed"] == (0, 0, None, None, None) and found["paid_amount"] == (1, 1, 1.0, 1.0, 0.0)


def test_turnover_between_any_two_releases(spark, scratch):
    rng = random.Random(11)
    patients = {r: {rng.randrange(size) for _ in range(size)} for r, size in (("1", 500), ("2", 800), ("3", 60_000), ("4", 90_000))}
    rows = [("D", "S", r, "e", f"p{i}") for r, ids in patients.items() for i in ids] + [("D", "S", "2", "e", None)] * 5 + [("D", "S", "5", "e", None), ("D", "S", "undated", "e", "p1")]
    events = spark.createDataFrame(rows, f"{TAGS}, pharmacy_event_id string, patient_id string")
    inputs = built_inputs(spark, {"pharmacy_events": events}, releases=("2", "1", "3", "4", "5"))
    patient_summaries(inputs.store, inputs.registry).write.parquet(f"{scratch}/patients")
    found = patient_turnover(spark.read.parquet(f"{scratch}/patients"), release_calendar(inputs.history.runs)).collect()
    order = ["2", "1", "3", "4", "5"]
    assert sorted((r.earlier_release, r.later_release) for r in found) == sorted((a, b) for i, a in enumerate(order) for b in order[i + 1 :])
    for row in found:
        a, b = patients.get(row.earlier_release, set()), patients.get(row.later_release, set())
        allowed = 0 if len(a | b) <= 1000 else 0.03 * len(a | b)
        for estimate, exact in ((row.kept, a & b), (row.gained, b - a), (row.lost, a - b)):
            assert estimate == pytest.approx(len(exact), abs=allowed)
