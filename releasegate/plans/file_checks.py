"""A team's own check queries, kept as files.

A folder holds one SQL file for each profile (``<profile>.sql``) and
``shared.sql`` for all others. In the text, ``{{DB}}``, ``{{SCHEMA}}``,
``{{REVIEW_SUFFIX}}`` and ``{{LATEST_SUFFIX}}`` (the baseline) stand for the
dataset's values, and ``{{DB}}.{{SCHEMA}}.TABLE_{{REVIEW_SUFFIX}}`` names a
snapshot. A query returns ``TABLE_NAME``, ``ROW_COUNT`` and ``ROW_DELTA_PCT``.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from releasegate.session import SPARK_FAILURES, first_line, materialize, union_all
from releasegate.sources.snapshots import MissingSnapshotError, SnapshotStore

SHARED = "shared"
SHIPPED_QUERIES = files("releasegate") / "check_queries"
# Datasets whose queries run at the same time.
AT_ONCE = 8
SNAPSHOT = re.compile(r"\{\{DB\}\}\.\{\{SCHEMA\}\}\.(\w+)_\{\{(REVIEW_SUFFIX|LATEST_SUFFIX)\}\}")
RESULT_SCHEMA = "database string, schema string, table_name string, row_count bigint, row_delta_pct double, error string"


def read_check_queries(folder: Traversable = SHIPPED_QUERIES) -> dict[str, str]:
    """Query texts of a folder on the machine that starts the run, by file stem."""
    return {f.name.removesuffix(".sql"): f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}


def run_check_queries(store: SnapshotStore, ready: DataFrame, queries: dict[str, str]) -> DataFrame:
    """Results of the check query of every ready dataset.

    A dataset whose query fails, reads a missing snapshot or doesn't exist gets
    one row with ``error``; the other datasets go on.
    """

    def check(dataset: Row) -> DataFrame | tuple:
        try:
            return _run_query(store, dataset, queries.get(dataset["profile"], queries.get(SHARED)))
        except (MissingSnapshotError, *SPARK_FAILURES) as exc:
            return dataset["database"], dataset["schema"], None, None, None, first_line(exc)

    # One row for each dataset under review.
    datasets = ready.select("database", "schema", "profile", "review_suffix", "baseline_suffix").collect()
    with ThreadPoolExecutor(AT_ONCE) as pool:
        results = list(pool.map(check, datasets))
    failures = store.spark.createDataFrame([r for r in results if isinstance(r, tuple)], RESULT_SCHEMA)
    return union_all([failures, *(r for r in results if isinstance(r, DataFrame))])


def _run_query(store: SnapshotStore, dataset: Row, text: str | None) -> DataFrame:
    if text is None:
        raise MissingSnapshotError(f"no check query for profile {dataset['profile']}")
    values = {
        "DB": dataset["database"], "SCHEMA": dataset["schema"],
        "REVIEW_SUFFIX": dataset["review_suffix"], "LATEST_SUFFIX": dataset["baseline_suffix"],
    }
    views: list[str] = []

    def view(match: re.Match) -> str:
        snapshot = store.read_snapshot(match[1], values["DB"], values["SCHEMA"], values[match[2]])
        views.append(f"snapshot_{uuid.uuid4().hex}")
        snapshot.createTempView(views[-1])
        return views[-1]

    try:
        query = SNAPSHOT.sub(view, text)
        for name, value in values.items():
            query = query.replace(f"{{{{{name}}}}}", value.replace("\\", "\\\\").replace("'", "\\'"))
        found = store.spark.sql(query).select(
            F.lit(values["DB"]).alias("database"),
            F.lit(values["SCHEMA"]).alias("schema"),
            F.col("table_name").cast("string").alias("table_name"),
            F.col("row_count").cast("bigint").alias("row_count"),
            F.col("row_delta_pct").cast("double").alias("row_delta_pct"),
            F.lit(None).cast("string").alias("error"),
        )
        return materialize(found)
    finally:
        for name in views:
            store.spark.catalog.dropTempView(name)
