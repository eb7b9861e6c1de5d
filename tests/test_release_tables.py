"""Releases and histories kept as separate tables, and check queries kept as files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from releasegate.plans.deliver import run_qa
from releasegate.plans.file_checks import read_check_queries
from releasegate.plans.run import QaInputs, ReleaseQa
from releasegate.sources.snapshots import SnapshotStore
from tests.helpers import rows_of

TS = dt.datetime(2025, 7, 1)
CLAIM = "pharmacy_event_id string, patient_id string, fill_date date"


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Three databases made up for the test: one complete, one whose baseline
    release is missing and one without a history table."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    registry = [(d, "S:1", "plaid", "", "") for d in ("WHOLE", "PART", "LOST")]
    spark.createDataFrame(registry, "Database string, Schema string, Fabric string, Status string, Email string").write.parquet(f"{root}/qa_registry.parquet")
    runs = [
        (d, n, state, f'["PHARMACY_EVENTS_{n}"]', dt.datetime(2025, 1, n))
        for d in ("WHOLE", "PART") for n, state in ((1, "LATEST"), (2, "QA"))
    ]
    spark.createDataFrame(runs, "database string, cohort_id bigint, status string, table_info string, run_start_time timestamp").write.partitionBy("database").parquet(f"{root}/history")
    day = dt.date(2025, 1, 1)
    tables = {
        ("WHOLE", 1): [("a", "p", day), ("b", "q", day), ("c", None, day), ("d", "r", day)],
        ("WHOLE", 2): [("a", "p", day), ("a", "p", day), ("c", "q", day), ("d", "r", day), ("e", "s", None)],
        ("PART", 2): [("a", "p", day)],
    }
    for (database, release), rows in tables.items():
        spark.createDataFrame(rows, CLAIM).write.parquet(
            f"{root}/tables/database={database}/schema=S%3A1/table=PHARMACY_EVENTS_{release}"
        )
    return ReleaseQa(QaInputs.from_release_tables(spark, root), TS)


def test_run_over_separate_tables(warehouse):
    summary = {r["database"]: (r["status"], r["review_row_count"], r["latest_row_count"]) for r in warehouse.summary.collect()}
    # The tables that plaid has beside PHARMACY_EVENTS are missing.
    assert summary == {"WHOLE": ("QA_ERROR", 5, 4), "PART": ("QA_ERROR", 0, 0), "LOST": ("ERROR", 0, 0)}
    deltas = warehouse.release_deltas.filter("version = 'new'").collect()
    assert [(r["row_delta_pct"], r["patient_count"], r["patient_delta"]) for r in deltas] == [(25.0, 4, 1)]
    missing = warehouse.check_errors.filter(F.col("table") == "PHARMACY_EVENTS").select("database", "suffix").distinct()
    assert rows_of(missing) == [("PART", "1")]


def test_only_the_asked_release_is_opened(warehouse):
    frame = warehouse.inputs.store.frame("PHARMACY_EVENTS").filter(F.col("release") == "2")
    assert len(frame.inputFiles()) > 0
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "substring_index(table" in plan


def _with_queries(run, folder=None):
    return ReleaseQa(run.inputs, TS, check_queries=read_check_queries(folder) if folder else read_check_queries())


def test_releases_as_catalog_tables(spark, warehouse):
    """Only the tables of the compared releases are opened, and all results stay the same."""
    folder = warehouse.inputs.store
    for database, release in (("WHOLE", 1), ("WHOLE", 2), ("PART", 2)):
        folder.read_snapshot("PHARMACY_EVENTS", database, "S:1", str(release)).createOrReplaceTempView(f"{database}_{release}")
    opened = []

    class Named(str):
        """A name pattern that notes what is looked up."""

        def format(self, **parts):
            opened.append((parts["table"], parts["database"], parts["release"]))
            return "{database}_{release}".format(**parts) if parts["table"] == "PHARMACY_EVENTS" else "no_such_table"

    store = SnapshotStore.release_catalog(spark, Named())
    run = ReleaseQa(QaInputs(warehouse.inputs.registry, warehouse.inputs.history, store), TS)
    assert rows_of(run.summary) == rows_of(warehouse.summary)
    assert rows_of(run.detail_report) == rows_of(warehouse.detail_report)
    assert {release for _, _, release in opened} == {"1", "2"} and len(set(opened)) == 2 * 2 * 7
