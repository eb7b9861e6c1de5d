"""Comparison helpers for tests."""

import datetime as dt
import math

import duckdb

from releasegate.plans.run import QaInputs
from releasegate.sources.history import read_run_history
from releasegate.sources.snapshots import SnapshotStore


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def rows_of(df, columns=None):
    cols = columns or df.columns
    return sorted(
        (tuple(normalize(r[c]) for c in cols) for r in df.select(*cols).collect()),
        key=repr,
    )


def duckdb_rows(directory, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{directory}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = [tuple(normalize(v) for v in row) for row in rel.fetchall()]
    return names, sorted(out, key=repr)


def built_inputs(spark, tables, profile="plaid", releases=("1", "2")):
    """Inputs of one dataset, D.S, whose last two releases are compared. ``tables`` holds its sources."""
    registry = spark.createDataFrame([("D", "S", profile, "", "")], "Database string, Schema string, Fabric string, Status string, Email string")
    states = dict(zip(releases[::-1], ("QA", "LATEST")))
    runs = spark.createDataFrame(
        [("D", n, states.get(r, "ARCHIVED"), f'["T_{r}"]', dt.datetime(2024, n, 1)) for n, r in enumerate(releases, 1)],
        "database string, cohort_id long, status string, table_info string, run_start_time timestamp",
    )
    return QaInputs(registry, read_run_history(spark, registry, runs=lambda: runs), SnapshotStore(spark, tables.get))
