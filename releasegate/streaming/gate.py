"""Gate decisions kept current while runs stream into the history.

Each micro-batch of new runs is appended to a history table under the state
folder, in a folder named after the batch, so a replayed batch replaces its
own rows instead of adding them twice. The gate is then recomputed over the
whole history table (small control data) and written as one file of its own
for each batch, so readers always find complete decisions. A late run, older than runs already seen, simply takes its
place by start time in the next computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from releasegate.operators.releases import gate_datasets, pending_datasets
from releasegate.sources.history import HISTORY_COLUMNS, HISTORY_SCHEMA
from releasegate.streaming.sources import run_to_end

GATE_SCHEMA = (
    "database string, schema string, outcome string, newest_cohort_id bigint, "
    "previous_cohort_id bigint, review_suffix string, baseline_suffix string"
)


def history_table(state: str) -> str:
    return f"{state.rstrip('/')}/history"


def decisions_table(state: str) -> str:
    return f"{state.rstrip('/')}/decisions"


def stream_gate(
    spark: SparkSession,
    registry: DataFrame,
    runs: DataFrame,
    state: str,
    force: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the streaming gate. ``runs`` is a streaming DataFrame of run
    rows; ``state`` is a folder in shared storage that holds the
    checkpoint, the accumulated history and the current decisions."""
    pending = pending_datasets(registry, force)
    databases = registry.select("Database").distinct().withColumnRenamed("Database", "database")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*HISTORY_COLUMNS).join(databases, "database", "left_semi")
        rows.write.mode("overwrite").parquet(f"{history_table(state)}/batch={batch_id:012d}")
        history = read_history(spark, state)
        decisions = gate_datasets(pending, history).repartition(1)
        decisions.write.mode("overwrite").parquet(f"{decisions_table(state)}/batch={batch_id:012d}")

    writer = runs.writeStream.foreachBatch(apply).option("checkpointLocation", f"{state.rstrip('/')}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_history(spark: SparkSession, state: str) -> DataFrame:
    """The history accumulated so far (empty before the first batch)."""
    try:
        return spark.read.schema(HISTORY_SCHEMA).parquet(history_table(state)).select(*HISTORY_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], HISTORY_SCHEMA)


def read_decisions(spark: SparkSession, state: str) -> DataFrame:
    """The current gate decisions: those of the newest batch."""
    try:
        written = spark.read.schema(f"{GATE_SCHEMA}, batch bigint").parquet(decisions_table(state))
        newest = written.agg(F.max("batch")).first()[0]
        return written.filter(F.col("batch") == F.lit(newest)).drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], GATE_SCHEMA)


def gate_until_caught_up(
    spark: SparkSession, registry: DataFrame, runs: DataFrame, state: str, force: bool = False
) -> DataFrame:
    """Process every run available now and return the decisions."""
    run_to_end(stream_gate(spark, registry, runs, state, force=force))
    return read_decisions(spark, state)
