"""Alerts: stale dates, repeated keys and row / patient drift.

Every operator works on all datasets at once and keeps ``database, schema``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasegate.functions.numbers import format_threshold
from releasegate.functions.text import strip_ws

ALERT_COLUMNS = ("database", "schema", "alert_type", "message", "table_name", "timestamp")
ALERT_SCHEMA = (
    "database string, schema string, alert_type string, message string, "
    "table_name string, timestamp timestamp"
)
ARROW = "→"
PLUS_MINUS = "±"


def _ts(checked_at) -> Column:
    return F.lit(checked_at).cast("timestamp")


def label_bucket(label: Column) -> Column:
    """Freshness bucket of a label, first rule wins; NULL for unknown labels.

    The outpatient rule comes before the inpatient one, because
    'NON_INPATIENT' contains 'INPATIENT'.
    """
    u = F.upper(label)
    return (
        F.when(u.contains("NON_INPATIENT") & u.contains("SERVICE_DATE"), F.lit("NON_INPATIENT SERVICE DATE"))
        .when(u.contains("INPATIENT") & u.contains("DATE"), F.lit("INPATIENT DATE"))
        .when((u.contains("SERVICE_LINE") | u.contains("SERVICE LINE")) & u.contains("DATE"), F.lit("SERVICE LINE DATE"))
        .when(u.contains("FILL_DATE"), F.lit("RX FILL DATE"))
        .when(u.contains("SERVICE_DATE"), F.lit("SERVICE DATE"))
    )


def label_side(label: Column) -> Column:
    """'review' for LATEST labels, else 'baseline' for PREVIOUS, else NULL."""
    u = F.upper(label)
    return F.when(u.contains("LATEST"), F.lit("review")).when(u.contains("PREVIOUS"), F.lit("baseline"))


def freshness_buckets(freshness: DataFrame, label_buckets: DataFrame | None = None) -> DataFrame:
    """Pair review and baseline newest days per (database, schema, bucket).

    ``freshness`` has database, schema, test, result. The day is the result
    read as a date or timestamp and cut to the day; NULL and unreadable results,
    unknown labels and labels without a side are ignored. ``label_buckets``
    (test, bucket) names the bucket of labels the words do not cover.
    """
    rows = freshness
    bucket = label_bucket(F.col("test"))
    if label_buckets is not None:
        rows = rows.join(F.broadcast(label_buckets.withColumnRenamed("bucket", "declared")), "test", "left")
        bucket = F.coalesce(F.col("declared"), bucket)
    text = F.col("result").cast("string")
    day = F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.to_date(F.try_to_timestamp(text)))
    parsed = rows.select(
        "database",
        "schema",
        bucket.alias("bucket"),
        label_side(F.col("test")).alias("side"),
        day.alias("day"),
    ).filter(F.col("bucket").isNotNull() & F.col("side").isNotNull() & F.col("day").isNotNull())
    return parsed.groupBy("database", "schema", "bucket").agg(
        F.max(F.when(F.col("side") == "review", F.col("day"))).alias("review_day"),
        F.max(F.when(F.col("side") == "baseline", F.col("day"))).alias("baseline_day"),
    )


def stale_alerts(buckets: DataFrame, checked_at) -> DataFrame:
    """An alert for each bucket whose review and baseline days are equal."""
    same = buckets.filter(F.col("review_day") == F.col("baseline_day"))
    return same.select(
        "database",
        "schema",
        F.concat(F.col("bucket"), F.lit(" STALE")).alias("alert_type"),
        F.concat(F.col("bucket"), F.lit(f" SAME {ARROW} "), F.date_format("review_day", "yyyy-MM-dd")).alias("message"),
        F.col("bucket").alias("table_name"),
        _ts(checked_at).alias("timestamp"),
    )


def date_regression_check(buckets: DataFrame) -> DataFrame:
    """Buckets whose newest day moved backwards from baseline to review."""
    both = buckets.filter(F.col("review_day").isNotNull() & F.col("baseline_day").isNotNull())
    regressed = F.col("review_day") < F.col("baseline_day")
    return both.select(
        "database",
        "schema",
        "bucket",
        "review_day",
        "baseline_day",
        regressed.alias("regressed"),
        F.when(regressed, F.datediff("baseline_day", "review_day")).otherwise(F.lit(0)).cast("int").alias("days_back"),
    )


def alert_table_name(details: DataFrame) -> DataFrame:
    """The table a detail row speaks of: table_name, else tablename, else
    database_schema, the first non-blank; and its display form."""
    return details.select("database", "schema", *_name_columns(details))


def _name_columns(details: DataFrame) -> list[Column]:
    def usable(c: Column) -> Column:
        return F.when(F.trim(strip_ws(c)) != F.lit(""), c)

    cols = set(details.columns)
    parts = []
    for c in ("table_name", "tablename"):
        if c in cols:
            parts.append(usable(F.col(c)))
    parts.append(usable(F.concat_ws("_", F.col("database"), F.col("schema"))))
    name = F.coalesce(*parts)
    return [name.alias("name"), strip_ws(F.translate(name, "_", " ")).alias("display_name")]


def column_table(column: Column) -> Column:
    """Table of a duplicate metric column, first rule wins; NULL if none."""
    u = F.upper(column)
    return (
        F.when(u.contains("NON_INPATIENT"), F.lit("NON_INPATIENT_EVENTS"))
        .when(u.contains("INPATIENT"), F.lit("INPATIENT_EVENTS"))
        .when(u.contains("RX") | u.contains("PHARMACY"), F.lit("PHARMACY_EVENTS"))
        .when(u.contains("HEADERS"), F.lit("MEDICAL_HEADERS"))
        .when(u.contains("SERVICE_LINE"), F.lit("MEDICAL_SERVICE_LINES"))
        .when(u.contains("MEDICAL"), F.lit("MEDICAL_EVENTS"))
    )


def duplicate_metrics(details: DataFrame, column_tables: DataFrame | None = None) -> DataFrame:
    """Every non-NULL duplicate percentage in the detail rows, with its table.

    Columns ending in 'duplicate_percentage' (any case) are unpivoted;
    values that do not read as numbers are dropped. ``column_tables``
    (metric_column, table_name) names tables the column words do not cover.
    """
    metric_cols = [c for c in details.columns if c.lower().endswith("duplicate_percentage")]
    out_schema = "database string, schema string, metric_column string, table_name string, percentage double"
    if not metric_cols:
        return details.sparkSession.createDataFrame([], out_schema)
    base = details.select(
        "database",
        "schema",
        *_name_columns(details)[:1],
        *[F.col(f"`{c}`").cast("string").alias(c.lower()) for c in metric_cols],
    )
    long = base.unpivot(
        ["database", "schema", "name"],
        [c.lower() for c in metric_cols],
        "metric_column",
        "raw",
    ).filter(F.col("raw").isNotNull())
    table = column_table(F.col("metric_column"))
    if column_tables is not None:
        long = long.join(F.broadcast(column_tables.withColumnRenamed("table_name", "declared")), "metric_column", "left")
        table = F.coalesce(F.col("declared"), table)
    return long.select(
        "database",
        "schema",
        "metric_column",
        F.coalesce(table, F.col("name")).alias("table_name"),
        F.col("raw").try_cast("double").alias("percentage"),
    ).filter(F.col("percentage").isNotNull())


def _round2(c: Column) -> Column:
    """Half away from zero to two places, exactly, for doubles already near
    two places (the decimal text of the double is rounded)."""
    return F.round(c.cast("string").cast("decimal(38,10)"), 2).cast("double")


def duplicate_alerts(metrics: DataFrame, checked_at, threshold: float = 0) -> DataFrame:
    """An alert per metric whose rounded percentage is above ``threshold``."""
    rounded = _round2(F.col("percentage"))
    hits = metrics.withColumn("rounded", rounded).filter(F.col("rounded") > F.lit(float(threshold)))
    return hits.select(
        "database",
        "schema",
        F.concat(F.col("table_name"), F.lit(" DUPLICATES")).alias("alert_type"),
        F.concat(F.lit("Duplicates detected -> "), F.format_string("%.2f", F.col("rounded")), F.lit("%")).alias("message"),
        "table_name",
        _ts(checked_at).alias("timestamp"),
    )


def _delta_alerts(deltas: DataFrame, checked_at, threshold: float, metric: str, word: str, kind: str) -> DataFrame:
    limit = format_threshold(threshold)
    rows = deltas.filter(
        (F.col("version") == F.lit("new")) & (F.abs(F.col(metric)) > F.lit(float(threshold)))
    )
    display = _name_columns(rows)[1]
    return rows.select(
        "database",
        "schema",
        F.concat(F.col("table_name"), F.lit(f" {kind}")).alias("alert_type"),
        F.concat(
            display,
            F.lit(f" {word} delta > {PLUS_MINUS}{limit}% {ARROW} "),
            F.format_string("%.2f", F.col(metric)),
            F.lit("%"),
        ).alias("message"),
        "table_name",
        _ts(checked_at).alias("timestamp"),
    )


def row_delta_alerts(deltas: DataFrame, checked_at, threshold: float = 2) -> DataFrame:
    """An alert per 'new' volume row whose |row_delta_pct| exceeds ``threshold``."""
    return _delta_alerts(deltas, checked_at, threshold, "row_delta_pct", "row", "ROW DELTA")


def patient_delta_alerts(deltas: DataFrame, checked_at, threshold: float = 2) -> DataFrame:
    """An alert per 'new' volume row whose |patient_delta_pct| exceeds ``threshold``."""
    return _delta_alerts(deltas, checked_at, threshold, "patient_delta_pct", "patient", "PATIENT DELTA")


def error_alerts(details: DataFrame, checked_at: dt.datetime) -> DataFrame:
    """One alert for every dataset with failed checks, naming them."""
    name = F.concat_ws(".", "database", "schema")
    failed = details.filter(F.col("error").isNotNull()).groupBy("database", "schema").agg(
        F.array_join(F.array_sort(F.collect_set("check")), ", ").alias("checks"), F.count(F.lit(1)).alias("n")
    )
    return failed.select(
        "database", "schema",
        F.concat(name, F.lit(" QA ERROR")).alias("alert_type"),
        F.concat(F.lit("Checks failed -> "), "checks", F.lit(" ("), F.col("n").cast("string"), F.lit(")")).alias("message"),
        name.alias("table_name"),
        F.lit(checked_at).cast("timestamp").alias("timestamp"),
    )


def all_alerts(*parts: DataFrame) -> DataFrame:
    """Union of alert frames, nothing deduplicated."""
    out = parts[0].select(*ALERT_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*ALERT_COLUMNS))
    return out


__all__ = [
    "ALERT_COLUMNS",
    "ALERT_SCHEMA",
    "alert_table_name",
    "all_alerts",
    "column_table",
    "date_regression_check",
    "duplicate_alerts",
    "duplicate_metrics",
    "freshness_buckets",
    "label_bucket",
    "patient_delta_alerts",
    "row_delta_alerts",
    "stale_alerts",
]
