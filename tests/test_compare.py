"""Comparisons of releases against plain-Python counts over the same rows."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from releasegate.plans import compare
from releasegate.plans.backfill import release_calendar
from releasegate.plans.deliver import deliver_messages, run_qa
from releasegate.plans.profiles import SHIPPED
from releasegate.plans.run import QaInputs, ReleaseQa
from releasegate.plans.snapshots import event_specs
from releasegate.operators.releases import dataset_profiles
from releasegate.sources.snapshots import PATIENT_SOURCE, source_of
from tests.test_run import _pct

TS = dt.datetime(2025, 7, 1)
TAGS = ("database", "schema", "release", "table_name")


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def case(spark, request):
    directory = request.getfixturevalue(request.param)
    snapshots = defaultdict(list)
    specs = event_specs()
    for name in {source_of(t.name)[0] for p in SHIPPED.values() for t in p.tables}:
        table = next((t for t in specs if source_of(t)[0] == name), None)
        for row in pq.read_table(f"{directory}/{name}.parquet").to_pylist():
            snapshots[row["database"], row["schema"], row.get("table_name") or table, row["release"]].append(row)
    inputs = QaInputs.from_directory(spark, directory)
    return inputs, ReleaseQa(inputs, TS), snapshots


def _exact(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value + 0.0
    return tuple(value) if isinstance(value, list) else value


def _ready_tables(qa):
    for d in qa.ready.collect():
        for t in SHIPPED[d["profile"]].tables if d["profile"] in SHIPPED else ():
            yield d["database"], d["schema"], t, d["review_suffix"], d["baseline_suffix"]


def test_release_row_changes(case):
    _, qa, snapshots = case
    expected = set()
    for db, sc, t, review, baseline in _ready_tables(qa):
        new, old = snapshots.get((db, sc, t.name, review)), snapshots.get((db, sc, t.name, baseline))
        if not t.duplicate_key or not new or not old or review == baseline:
            continue
        keys = defaultdict(lambda: (Counter(), Counter()))
        for side, rows in enumerate((new, old)):
            for r in rows:
                keys[tuple(r[c] for c in t.duplicate_key)][side][tuple(_exact(v) for c, v in r.items() if c not in TAGS)] += 1
        for key, (a, b) in keys.items():
            if a != b:
                change = "added" if not b else "withdrawn" if not a else "changed"
                ids = (key[0], None, *key[1:]) if len(key) == 3 else (*key, None, None)
                expected.add((db, sc, t.name, *ids, change, a.total(), b.total()))
    got = [tuple(r) for r in compare.release_row_changes(qa).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_column_fill_drift(case):
    _, qa, snapshots = case
    expected = set()
    for db, sc, t, review, baseline in _ready_tables(qa):
        new, old = snapshots.get((db, sc, t.name, review)), snapshots.get((db, sc, t.name, baseline))
        if not new or not old:
            continue
        for c in [c for c in new[0] if c not in TAGS]:
            a, b = (sum(r[c] is not None and r[c] != "" and r[c] != [] for r in rows) for rows in (new, old))
            x, y = _pct(a, len(new)), _pct(b, len(old))
            expected.add((db, sc, t.name, c, a, b, x, y, round(x - y, 2)))
    got = [tuple(r) for r in compare.column_fill_drift(qa).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_event_month_runout(case):
    inputs, _, snapshots = case
    calendar = defaultdict(list)
    for r in release_calendar(inputs.history.runs).orderBy("release_order").collect():
        calendar[r["database"]].append(r["release"])
    expected = set()
    for d in dataset_profiles(inputs.registry).collect():
        for t in SHIPPED[d["profile"]].tables if d["profile"] in SHIPPED else ():
            before, previous = None, None
            for release in calendar[d["database"]] if t.date_cols else ():
                rows = snapshots.get((d["database"], d["schema"], t.name, release))
                if not rows:
                    continue
                days = [next((r[c] for c in t.date_cols if r[c] is not None), None) for r in rows]
                now = Counter(day and day.replace(day=1) for day in days)
                for month in set(now) | set(before or ()):
                    n, m = now[month], None if before is None else before[month]
                    delta = None if m is None else n - m
                    expected.add((d["database"], d["schema"], t.name, release, month, previous, n, m, delta, _pct(delta, m)))
                before, previous = now, release
    got = [tuple(r) for r in compare.event_month_runout(inputs).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_unlinked_patients(case):
    inputs, _, snapshots = case
    specs, expected = event_specs(), set()
    rosters = [k for k in snapshots if source_of(k[2])[0] == PATIENT_SOURCE]
    for (db, sc, table, release), rows in snapshots.items():
        if table not in specs:
            continue
        cols = specs[table].patient_cols

        def patients(rows):
            ids = (tuple(r[c] for c in cols) for r in rows)
            return Counter(i for i in ids if any(x is not None for x in i))

        found = patients(rows)
        for key in rosters:
            if (key[0], key[1], key[3]) == (db, sc, release):
                missing = {p: n for p, n in found.items() if p not in patients(snapshots[key])} if found else {}
                n = sum(missing.values())
                expected.add((db, sc, release, table, key[2], len(rows), len(rows) - found.total(), n, len(missing), _pct(n, len(rows))))
    got = [tuple(r) for r in compare.unlinked_patients(inputs.store).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_messages_are_delivered_once(spark, sf0001, scratch):
    run = run_qa(QaInputs.from_directory(spark, sf0001), scratch, TS)
    first = deliver_messages(run).collect()
    assert sorted(deliver_messages(run).collect()) == sorted(first)
    assert spark.read.json(f"{scratch}/outbox").count() == len(first) == run.digest.count() > 0
    alerts = Counter((r["database"], r["schema"]) for r in run.qa.alerts.unionByName(run.qa.error_alerts).collect())
    for r in first:
        assert f" {r['database']}.{r['schema']}." in r["body"]
        assert len(r["alerts"]) == alerts[r["database"], r["schema"]] and r["alerts"] == sorted(r["alerts"])
        assert r["detail_count"] > 0
