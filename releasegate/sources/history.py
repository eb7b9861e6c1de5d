"""Run history: the delivery runs each database has logged."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasegate.functions.text import folder_name
from releasegate.session import SPARK_FAILURES, first_line, is_unreadable, materialize, union_all

HISTORY_COLUMNS = ("database", "cohort_id", "status", "table_info", "run_start_time")
HISTORY_SCHEMA = (
    "database string, cohort_id bigint, status string, table_info string, "
    "run_start_time timestamp"
)
HISTORY_ERROR_SCHEMA = "database string, error string"
# History tables that are read at the same time.
READS_AT_ONCE = 8


@dataclass(frozen=True)
class RunHistory:
    """Runs of the registry's databases, and the databases whose history
    could not be read (``errors``: database, error)."""

    runs: DataFrame
    errors: DataFrame


def _project(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("database").cast("string").alias("database"),
        F.col("cohort_id").cast("bigint").alias("cohort_id"),
        F.col("status").cast("string").alias("status"),
        F.col("table_info").cast("string").alias("table_info"),
        F.col("run_start_time").cast("timestamp").alias("run_start_time"),
    )


def stored_history(spark: SparkSession, root: str) -> Callable[[str], DataFrame]:
    """Opens histories stored as ``<root>/database=<database>/``."""
    return lambda database: spark.read.parquet(f"{root.rstrip('/')}/database={folder_name(database)}")


def read_run_history(
    spark: SparkSession,
    registry: DataFrame,
    runs: Callable[[], DataFrame] | None = None,
    history_of: Callable[[str], DataFrame] | None = None,
) -> RunHistory:
    """Collect the run history of every database the registry names.

    Either ``runs`` opens one table of all runs with a ``database`` column, and
    it is semi-joined to the registry's databases (exact text match), or
    ``history_of(database)`` opens the history table of one database, such as
    ``lambda d: spark.table(f"{d}.runs")``. Each is read once, and one that
    cannot be read becomes an error row for each database it holds, while the
    other databases go on.
    Values are not trimmed or parsed.
    """
    databases = registry.select(F.col("Database").alias("database")).distinct()
    if runs is not None:
        try:
            history = materialize(_project(runs()).join(databases, "database", "left_semi"))
            return RunHistory(history, spark.createDataFrame([], HISTORY_ERROR_SCHEMA))
        except SPARK_FAILURES as exc:
            if not is_unreadable(exc):
                raise
            reason = F.lit(f"Failed to read run history: {first_line(exc)}")
            return RunHistory(spark.createDataFrame([], HISTORY_SCHEMA), databases.select("database", reason.alias("error")))
    if history_of is None:
        raise ValueError("give either runs or history_of")

    def read(database: str) -> DataFrame | tuple[str, str]:
        try:
            return materialize(_project(history_of(database).withColumn("database", F.lit(database))))
        except SPARK_FAILURES as exc:
            if not is_unreadable(exc):
                raise
            return database, f"Failed to read run history: {first_line(exc)}"

    # One table for each database: the names must be known here to open them.
    names = [r["database"] for r in databases.collect()]
    with ThreadPoolExecutor(READS_AT_ONCE) as pool:
        found = list(pool.map(read, names))
    history = union_all([spark.createDataFrame([], HISTORY_SCHEMA), *(f for f in found if isinstance(f, DataFrame))])
    failures = [f for f in found if isinstance(f, tuple)]
    return RunHistory(history, spark.createDataFrame(failures, HISTORY_ERROR_SCHEMA))
