"""Checks over snapshot tables: freshness, repeated keys and volume.

Every check is an aggregation grouped by the snapshot key
(``table_name, database, schema, release``), so one pass over a source table
measures every snapshot it holds. Rows are first projected to one shape
(:func:`measure_rows`), which lets sources with different layouts share one
aggregation pipeline, and all aggregates are algebraic, so Spark combines
them map-side: a hot key, a NULL key or a placeholder patient collapses to
one row per task before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasegate.functions.dates import first_present_date
from releasegate.functions.numbers import pct
from releasegate.sources.snapshots import SNAPSHOT_KEY, TAGS

WIDTH = 3  # parts of a duplicate key or patient tuple; the last holds any further columns
KEY_TYPE = "struct<k1:string,k2:string,k3:string>"
PATIENT_TYPE = "struct<p1:string,p2:string,p3:string>"
FLAGS = ("keyed", "has_patient", "dated")
METRIC_SCHEMA = (
    "table_name string, database string, schema string, release string, row_count bigint, "
    "patient_count bigint, max_date date, duplicate_rows bigint, duplicate_percentage double"
)


@dataclass(frozen=True)
class MeasureSpec:
    """What to measure in one table: duplicate key, patient columns, dates."""

    key_cols: tuple[str, ...] = ()
    patient_cols: tuple[str, ...] = ()
    date_cols: tuple[str, ...] = ()

    def fused(self) -> bool:
        """True when distinct patients can be counted from key groups, which
        holds when the patient columns are part of the duplicate key."""
        return not self.key_cols or set(self.patient_cols) <= set(self.key_cols)


def _tuple(cols: tuple[str, ...], names: tuple[str, ...], type_name: str) -> Column:
    values = [F.col(c).cast("string") for c in cols]
    if len(values) > WIDTH:
        # As JSON, NULL differs from every text.
        values[WIDTH - 1 :] = [F.to_json(F.array(*values[WIDTH - 1 :]))]
    parts = [v.alias(n) for v, n in zip(values, names)]
    parts += [F.lit(None).cast("string").alias(n) for n in names[len(cols):]]
    return F.struct(*parts).cast(type_name)


def key_tuple(cols: tuple[str, ...]) -> Column:
    """A duplicate key as a fixed-width struct; NULL parts compare equal."""
    return _tuple(cols, ("k1", "k2", "k3"), KEY_TYPE)


def named_key(cols: tuple[str, ...]) -> list[Column]:
    """A duplicate key under the names that all tables share: the event id,
    then the patient id or the pair of tokens; the others are NULL."""
    parts = {"event_id": cols[0]}
    parts |= dict(zip(("patient_token_1", "patient_token_2") if len(cols) > 2 else ("patient_id",), cols[1:]))
    names = ("event_id", "patient_id", "patient_token_1", "patient_token_2")
    return [(F.col(parts[n]) if n in parts else F.lit(None)).cast("string").alias(n) for n in names]


def patient_tuple(cols: tuple[str, ...]) -> Column:
    """A patient as a fixed-width struct, NULL when the row has no patient.

    One column is a patient id, and a NULL id is no patient. Several columns
    are a token tuple in which NULL is a value of its own, so (a, NULL),
    (NULL, a) and (NULL, NULL) are three patients.
    """
    if not cols:
        return F.lit(None).cast(PATIENT_TYPE)
    value = _tuple(cols, ("p1", "p2", "p3"), PATIENT_TYPE)
    if len(cols) == 1:
        return F.when(F.col(cols[0]).isNotNull(), value)
    return value


def measure_rows(
    frame: DataFrame,
    spec: MeasureSpec,
    patient: Column | None = None,
    has_patient: Column | None = None,
) -> DataFrame:
    """Project a source's rows to the common measure shape.

    ``frame`` carries ``table_name`` and the tag columns. ``patient`` and
    ``has_patient`` override the spec's patient when it varies by dataset.
    ``grp`` holds the key without the patient, which stands beside it.
    """
    keyed = bool(spec.key_cols)
    beside = spec.patient_cols if patient is None else ()
    return frame.select(
        *[F.col(c) for c in SNAPSHOT_KEY],
        F.lit(keyed).alias("keyed"),
        (has_patient if has_patient is not None else F.lit(bool(spec.patient_cols))).alias("has_patient"),
        F.lit(bool(spec.date_cols)).alias("dated"),
        (key_tuple(tuple(c for c in spec.key_cols if c not in beside)) if keyed else F.lit(None).cast(KEY_TYPE)).alias("grp"),
        (patient if patient is not None else patient_tuple(spec.patient_cols)).alias("patient"),
        first_present_date(*spec.date_cols).alias("event_date"),
    )


def split_measure_rows(frame: DataFrame, spec: MeasureSpec) -> list[DataFrame]:
    """Measure rows for a spec; two projections when patients are not part of
    the duplicate key (one for the key, one for the patients)."""
    if spec.fused():
        return [measure_rows(frame, spec)]
    keyed = MeasureSpec(spec.key_cols, (), spec.date_cols)
    patients = MeasureSpec((), spec.patient_cols, ())
    return [measure_rows(frame, keyed), measure_rows(frame, patients)]


def fused_metrics(rows: DataFrame, merge: bool = False, by: tuple[str, ...] = SNAPSHOT_KEY) -> DataFrame:
    """Every measure of every snapshot in ``rows`` (see :func:`measure_rows`).

    ``by`` names the columns that tell snapshots apart. Every group carries them
    through the shuffles, so a number costs less there than the key's four texts.

    Level 1 groups rows by duplicate key (or by patient for unkeyed tables)
    and counts them; level 2 sums per snapshot, counting members of repeated
    keys, distinct patients and the newest date. One scan per source; the
    key-level shuffle is the only one that carries many rows. With ``merge``
    the split projections of one snapshot are folded into one row.
    """
    snap = list(by) + list(FLAGS)
    groups = rows.groupBy(*snap, "grp", "patient").agg(
        F.count(F.lit(1)).alias("n"), F.max("event_date").alias("group_date")
    )
    per_snapshot = groups.groupBy(*snap).agg(
        F.sum("n").alias("rows_total"),
        F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("dup_total"),
        F.count_distinct("patient").alias("patients"),
        F.max("group_date").alias("newest"),
    )
    dup = F.when(F.col("keyed"), F.coalesce(F.col("dup_total"), F.lit(0)))
    out = per_snapshot.select(
        *[F.col(c) for c in by],
        F.col("rows_total").cast("bigint").alias("row_count"),
        F.when(F.col("has_patient"), F.col("patients")).cast("bigint").alias("patient_count"),
        F.when(F.col("dated"), F.col("newest")).alias("max_date"),
        dup.cast("bigint").alias("duplicate_rows"),
        F.when(F.col("keyed"), pct(dup, F.col("rows_total"))).alias("duplicate_percentage"),
    )
    if merge:
        out = out.groupBy(*by).agg(
            F.max("row_count").alias("row_count"),
            F.max("patient_count").alias("patient_count"),
            F.max("max_date").alias("max_date"),
            F.max("duplicate_rows").alias("duplicate_rows"),
            F.max("duplicate_percentage").alias("duplicate_percentage"),
        )
    return out


def max_event_date(rows: DataFrame) -> DataFrame:
    """Newest event date of every snapshot in the measure rows: the greatest
    of each row's first present date column; NULL when no row has one."""
    return rows.groupBy(*SNAPSHOT_KEY).agg(F.max("event_date").alias("max_date"))


def volume(rows: DataFrame) -> DataFrame:
    """Row count and exact distinct patients of every snapshot (NULL
    patients not counted; NULL count for tables without patients)."""
    return rows.groupBy(*SNAPSHOT_KEY, "has_patient").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("patient").alias("patients")
    ).select(
        *SNAPSHOT_KEY,
        F.col("row_count").cast("bigint"),
        F.when(F.col("has_patient"), F.col("patients")).cast("bigint").alias("patient_count"),
    )


def approx_volume(rows: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Exact row count and a theta-sketch estimate of distinct patients.

    With 2^14 nominal entries the relative standard error is about 0.8%, and
    a sketch stays exact until it holds that many patients. Sketches merge
    map-side, so no patient value is shuffled.
    """
    key = F.when(F.col("patient").isNotNull(), F.to_json(F.col("patient")))
    return rows.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.theta_sketch_estimate(F.theta_sketch_agg(key, lg_nom_entries))
        .cast("double")
        .alias("patient_estimate"),
    )


def duplicate_rate(frame: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    """Rows whose key repeats (all members counted), total rows and their
    percentage, per snapshot; NULL key parts compare equal."""
    counted = frame.groupBy(*SNAPSHOT_KEY, *key_cols).agg(F.count(F.lit(1)).alias("n"))
    per = counted.groupBy(*SNAPSHOT_KEY).agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.sum("n").cast("bigint").alias("total_rows"),
    )
    return per.withColumn("duplicate_percentage", pct("duplicate_rows", "total_rows"))


def duplicate_groups(frame: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    """Every key value held by more than one row of a snapshot, with
    ``dup_count``; the key columns keep their names."""
    return (
        frame.groupBy(*SNAPSHOT_KEY, *key_cols)
        .agg(F.count(F.lit(1)).alias("dup_count"))
        .filter(F.col("dup_count") > 1)
    )


def release_deltas(pairs: DataFrame, volumes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Row and patient change from the baseline to the review snapshot.

    ``pairs``: database, schema, table_name, review_suffix, baseline_suffix
    and any ``extra`` columns to carry. ``volumes``: row_count and
    patient_count per snapshot. A pair gives a 'new' row (review, with
    deltas) and a 'previous' row (baseline, deltas NULL); a pair with a
    missing snapshot gives nothing.
    """
    vol = volumes.select(*SNAPSHOT_KEY, "row_count", "patient_count")
    new = vol.select(
        "table_name", "database", "schema",
        F.col("release").alias("review_suffix"),
        F.col("row_count").alias("new_rows"), F.col("patient_count").alias("new_patients"),
    )
    old = vol.select(
        "table_name", "database", "schema",
        F.col("release").alias("baseline_suffix"),
        F.col("row_count").alias("old_rows"), F.col("patient_count").alias("old_patients"),
    )
    both = (
        pairs.join(new, ["database", "schema", "table_name", "review_suffix"], "inner")
        .join(old, ["database", "schema", "table_name", "baseline_suffix"], "inner")
    )
    row_delta = F.col("new_rows") - F.col("old_rows")
    patient_delta = F.col("new_patients") - F.col("old_patients")
    versions = F.array(
        F.struct(
            F.lit("new").alias("version"),
            F.col("new_rows").alias("row_count"),
            row_delta.alias("row_delta"),
            pct(row_delta, F.col("old_rows")).alias("row_delta_pct"),
            F.col("new_patients").alias("patient_count"),
            patient_delta.alias("patient_delta"),
            pct(patient_delta, F.col("old_patients")).alias("patient_delta_pct"),
        ),
        F.struct(
            F.lit("previous").alias("version"),
            F.col("old_rows").alias("row_count"),
            F.lit(None).cast("bigint").alias("row_delta"),
            F.lit(None).cast("double").alias("row_delta_pct"),
            F.col("old_patients").alias("patient_count"),
            F.lit(None).cast("bigint").alias("patient_delta"),
            F.lit(None).cast("double").alias("patient_delta_pct"),
        ),
    )
    exploded = both.select("database", "schema", *extra, "table_name", F.explode(versions).alias("v"))
    return exploded.select(
        "database",
        "schema",
        *extra,
        "table_name",
        F.col("v.version").alias("version"),
        F.col("v.row_count").cast("bigint").alias("row_count"),
        F.col("v.row_delta").cast("bigint").alias("row_delta"),
        F.col("v.row_delta_pct").cast("double").alias("row_delta_pct"),
        F.col("v.patient_count").cast("bigint").alias("patient_count"),
        F.col("v.patient_delta").cast("bigint").alias("patient_delta"),
        F.col("v.patient_delta_pct").cast("double").alias("patient_delta_pct"),
    )


__all__ = [
    "MeasureSpec",
    "TAGS",
    "approx_volume",
    "duplicate_groups",
    "duplicate_rate",
    "fused_metrics",
    "key_tuple",
    "max_event_date",
    "measure_rows",
    "patient_tuple",
    "release_deltas",
    "split_measure_rows",
    "volume",
]
