"""Measure rows for every snapshot of every source table.

Used by the whole-table queries (snapshot metrics, volumes, newest dates,
streaming). Event tables have one layout in every profile; patient-level
tables are keyed by the dataset's profile, which comes from the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasegate.operators.checks import MeasureSpec, measure_rows, patient_tuple, split_measure_rows
from releasegate.operators.releases import dataset_profiles
from releasegate.plans.profiles import SHIPPED, Profile
from releasegate.session import broadcast_if_small, union_all
from releasegate.sources.snapshots import (
    EVENT_SOURCES,
    PATIENT_SOURCE,
    REFERENCE_SOURCE,
    SNAPSHOT_KEY,
    SnapshotStore,
    source_of,
)


# Releases that the scans' pushed filter names; more are given as a range.
NAMED_RELEASES = 1000


def wanted_rows(store: SnapshotStore, wanted: DataFrame) -> dict[str, DataFrame]:
    """Rows of the ``wanted`` snapshots, by source table.

    ``wanted`` is a small computed table with the snapshot key; its further
    columns are added to the rows. Rows meet it on the full key, whatever its
    size; it is broadcast after its rows are counted.
    """
    asked = wanted.select("release").distinct()
    named = [r["release"] for r in asked.limit(NAMED_RELEASES + 1).collect()]
    read = F.col("release").isin(named)
    if len(named) > NAMED_RELEASES:
        read = F.col("release").between(*asked.agg(F.min("release"), F.max("release")).first())
    tables = [r["table_name"] for r in wanted.select("table_name").distinct().collect()]
    wanted = broadcast_if_small(wanted)
    out = {}
    for source in sorted({source_of(t)[0] for t in tables}):
        rows = store.source(source)
        if rows is None:
            continue
        if source in EVENT_SOURCES.values():
            rows = rows.withColumn("table_name", F.lit(next(t for t, s in EVENT_SOURCES.items() if s == source)))
        out[source] = rows.filter(read).join(wanted, list(SNAPSHOT_KEY))
    return out


def existing(store: SnapshotStore, wanted: DataFrame) -> DataFrame:
    """The ``wanted`` snapshots that have rows; only tag columns are read."""
    frames = [rows.select(*SNAPSHOT_KEY) for rows in wanted_rows(store, wanted).values()]
    return union_all(frames).distinct() if frames else wanted.select(*SNAPSHOT_KEY).limit(0)


def available(spec: MeasureSpec, columns: set[str]) -> MeasureSpec:
    """The spec without the measures whose columns the source lacks."""
    def keep(cols: tuple[str, ...]) -> tuple[str, ...]:
        return cols if set(cols) <= columns else ()

    return MeasureSpec(keep(spec.key_cols), keep(spec.patient_cols), keep(spec.date_cols))


def event_specs(profiles: dict[str, Profile] | None = None) -> dict[str, MeasureSpec]:
    """Measure spec of every event table (its layout is the same in every
    profile that has it)."""
    out: dict[str, MeasureSpec] = {}
    for p in (profiles or SHIPPED).values():
        for t in p.tables:
            if source_of(t.name)[0] == EVENT_SOURCES.get(t.name) and t.name not in out:
                out[t.name] = MeasureSpec(t.duplicate_key, t.patient_cols, t.date_cols)
    return out


def patient_kinds(profiles: dict[str, Profile] | None = None) -> dict[str, tuple[str, ...]]:
    """Profile name -> the patient columns of its patient-level tables."""
    out: dict[str, tuple[str, ...]] = {}
    for p in (profiles or SHIPPED).values():
        for t in p.tables:
            if source_of(t.name)[0] == PATIENT_SOURCE and t.patient_cols:
                out.setdefault(p.name, t.patient_cols)
    return out


def event_rows(
    store: SnapshotStore, tables: list[str] | None = None, profiles: dict[str, Profile] | None = None
) -> list[DataFrame]:
    """Measure rows of the event tables, every snapshot."""
    specs = event_specs(profiles)
    out = []
    for table in tables or list(specs):
        frame = store.frame(table)
        if frame is None:
            continue
        spec = available(specs[table], set(frame.columns))
        out.extend(split_measure_rows(frame, spec))
    return out


def patient_record_rows(
    store: SnapshotStore, registry: DataFrame, profiles: dict[str, Profile] | None = None
) -> DataFrame | None:
    """Measure rows of ``patient_records``: the patient is the id or the token
    tuple as the dataset's registry profile says; datasets with another or no
    profile have rows but no patient count."""
    src = store.source(PATIENT_SOURCE)
    if src is None:
        return None
    cols = set(src.columns)
    kinds = {p: c for p, c in patient_kinds(profiles).items() if set(c) <= cols}
    profile_of = broadcast_if_small(dataset_profiles(registry, profiles))
    tagged = src.join(profile_of, ["database", "schema"], "left")
    patient = F.lit(None).cast("struct<p1:string,p2:string,p3:string>")
    known = F.lit(False)
    for name, pcols in sorted(kinds.items()):
        hit = F.col("profile") == F.lit(name)
        patient = F.when(hit, patient_tuple(pcols)).otherwise(patient)
        known = known | F.coalesce(hit, F.lit(False))
    return measure_rows(tagged, MeasureSpec(), patient=patient, has_patient=known)


def reference_rows(store: SnapshotStore) -> DataFrame | None:
    """Measure rows of ``reference_records`` (rows only)."""
    src = store.source(REFERENCE_SOURCE)
    return None if src is None else measure_rows(src, MeasureSpec())


def all_measure_rows(
    store: SnapshotStore, registry: DataFrame, profiles: dict[str, Profile] | None = None
) -> tuple[DataFrame, bool]:
    """Measure rows of every snapshot of every source, and whether some
    table needed split projections (see :func:`split_measure_rows`)."""
    frames = event_rows(store, profiles=profiles)
    split = len(frames) > len([t for t in event_specs(profiles) if store.frame(t) is not None])
    for extra in (patient_record_rows(store, registry, profiles), reference_rows(store)):
        if extra is not None:
            frames.append(extra)
    return union_all(frames), split


def profile_datasets(registry: DataFrame, names: list[str], profiles: dict[str, Profile] | None = None) -> DataFrame:
    """(database, schema) of registry datasets whose profile is in ``names``."""
    return dataset_profiles(registry, profiles).filter(F.col("profile").isin(names)).select("database", "schema")


def patient_measure_rows(
    store: SnapshotStore,
    registry: DataFrame,
    tokens: bool,
    profiles: dict[str, Profile] | None = None,
) -> DataFrame | None:
    """Measure rows of every snapshot keyed by one patient id (``tokens``
    False) or by a token tuple (True): the event tables of that kind, and the
    patient-level tables of registry datasets whose profile uses it."""
    frames = []
    specs = event_specs(profiles)
    for table, spec in specs.items():
        if bool(len(spec.patient_cols) > 1) != tokens or not spec.patient_cols:
            continue
        frame = store.frame(table)
        if frame is None:
            continue
        frames.append(measure_rows(frame, MeasureSpec((), available(spec, set(frame.columns)).patient_cols, ())))
    kinds = {p: c for p, c in patient_kinds(profiles).items() if (len(c) > 1) == tokens}
    src = store.source(PATIENT_SOURCE)
    if src is not None and kinds:
        for cols in sorted(set(kinds.values())):
            names = sorted(p for p, c in kinds.items() if c == cols)
            if not set(cols) <= set(src.columns):
                continue
            chosen = broadcast_if_small(profile_datasets(registry, names, profiles))
            rows = src.join(chosen, ["database", "schema"], "left_semi")
            frames.append(measure_rows(rows, MeasureSpec((), cols, ())))
    return union_all(frames) if frames else None


def keyed_tables(profiles: dict[str, Profile] | None = None) -> dict[str, MeasureSpec]:
    """Event tables with a duplicate key."""
    return {t: s for t, s in event_specs(profiles).items() if s.key_cols}


def dated_tables(profiles: dict[str, Profile] | None = None) -> dict[str, MeasureSpec]:
    """Event tables with date columns."""
    return {t: s for t, s in event_specs(profiles).items() if s.date_cols}
