"""Run reports derived from the gate and the detail rows: the updated
registry and the owner digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasegate.functions.text import ESCAPED, strip_ws
from releasegate.operators.releases import ERROR_SUFFIX, HISTORY_ERROR, NO_METADATA, SKIPPED_RELEASED

QA_EXECUTED = "QA_EXECUTED"
QA_ERROR = "QA_ERROR"


def update_registry(registry: DataFrame, summary: DataFrame) -> DataFrame:
    """Apply run outcomes to registry statuses; rows without a summary row
    keep their Status. Other columns are unchanged, repeated rows kept."""
    new_status = (
        F.when(F.col("status") == F.lit(NO_METADATA), F.lit("NO_METADATA"))
        .when(F.col("status") == F.lit(SKIPPED_RELEASED), F.lit("Released"))
        .when(F.col("status").isin(ERROR_SUFFIX, QA_ERROR, HISTORY_ERROR), F.lit("ERROR"))
        .when(F.col("status") == F.lit(QA_EXECUTED), F.lit("QA done"))
    )
    s = summary.select(
        F.col("database").alias("Database"), F.col("schema").alias("Schema"), new_status.alias("new_status")
    )
    return registry.join(s, ["Database", "Schema"], "left").select(
        "Database", "Schema", "Fabric",
        F.coalesce(F.col("new_status"), F.col("Status")).alias("Status"),
        "Email",
    )


def _folder_name(value: Column) -> Column:
    name = value
    for c in ESCAPED:
        name = F.replace(name, F.lit(c), F.lit(f"%{ord(c):02X}"))
    return F.when(value == F.lit(""), F.lit("__HIVE_DEFAULT_PARTITION__")).otherwise(name)


def dataset_folder(root: str, database: Column, schema: Column) -> Column:
    """Folder of one dataset under a root written with ``partitionBy``."""
    return F.concat(F.lit(root.rstrip("/") + "/database="), _folder_name(database), F.lit("/schema="), _folder_name(schema))


def owner_messages(digest: DataFrame, details: DataFrame, alerts: DataFrame) -> DataFrame:
    """The message for each digest record: text, the dataset's alerts in order
    and where its report lies. A dataset has a few alerts for each table."""
    dataset = ["database", "schema"]
    listed = alerts.groupBy(*dataset).agg(F.sort_array(F.collect_list(F.struct("alert_type", "message"))).alias("alerts"))
    counts = details.groupBy(*dataset).agg(F.count(F.lit(1)).alias("detail_count"))
    body = F.concat(
        F.lit("Please find attached the QA summary and any metric alerts for "), F.concat_ws(".", *dataset), F.lit("."),
    )
    none = F.array().cast("array<struct<alert_type:string,message:string>>")
    return digest.join(listed, dataset, "left").join(counts, dataset, "left").select(
        *dataset, "recipient", "subject", body.alias("body"), F.coalesce("alerts", none).alias("alerts"),
        F.coalesce("detail_count", F.lit(0).cast("bigint")).alias("detail_count"), "details_path",
    )


def owner_digest(
    pending: DataFrame,
    details: DataFrame,
    alerts: DataFrame,
    details_root: str,
    alerts_root: str,
) -> DataFrame:
    """One record per (dataset, recipient) for datasets with detail rows and
    an owner: subject, alert count (0 allowed) and report folders."""
    owners = pending.select(
        F.col("Database").alias("database"), F.col("Schema").alias("schema"),
        strip_ws(F.col("Email")).alias("recipient"),
    ).filter(F.coalesce(F.col("recipient"), F.lit("")) != F.lit("")).distinct()
    reported = owners.join(details.select("database", "schema").distinct(), ["database", "schema"], "left_semi")
    counts = alerts.groupBy("database", "schema").agg(F.count(F.lit(1)).alias("alert_count"))
    out = reported.join(counts, ["database", "schema"], "left")
    n = F.coalesce(F.col("alert_count"), F.lit(0)).cast("bigint")
    return out.select(
        "database", "schema", "recipient",
        F.concat(F.lit("QA Report & Alerts for "), F.col("database"), F.lit("."), F.col("schema")).alias("subject"),
        n.alias("alert_count"),
        dataset_folder(details_root, F.col("database"), F.col("schema")).alias("details_path"),
        F.when(n > 0, dataset_folder(alerts_root, F.col("database"), F.col("schema"))).alias("alerts_path"),
    )
