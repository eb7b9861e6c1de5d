"""What totals and newest dates hide about a release.

Claims that were added, withdrawn or changed; columns that lost their values;
event months that fill up or vanish; patients that the release's own patient
tables lack. Each reads every source table once, only the snapshots it compares
and only the columns it needs, and combines equal rows before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField

from releasegate.functions.dates import first_present_date
from releasegate.functions.numbers import pct
from releasegate.operators.checks import named_key
from releasegate.operators.releases import check_catalog, dataset_profiles
from releasegate.plans.backfill import release_calendar
from releasegate.plans.profiles import DUPLICATES, FRESHNESS, SHIPPED, VOLUME, Profile
from releasegate.plans.run import QaInputs, ReleaseQa
from releasegate.plans.snapshots import dated_tables, event_specs, existing, keyed_tables, union_all, wanted_rows
from releasegate.session import materialize
from releasegate.sources.snapshots import PATIENT_SOURCE, SNAPSHOT_KEY, TAGS, SnapshotStore, source_of

DATASET = ("database", "schema")


def compared_tables(qa: ReleaseQa, check: str) -> DataFrame:
    """The tables that ``check`` covers in each ready dataset, with the releases to compare."""
    work = qa.only(check).work
    return materialize(work.select(*DATASET, "table_name", "review_suffix", "baseline_suffix").distinct())


def both_sides(pairs: DataFrame) -> DataFrame:
    """The two snapshots of each pair, told apart by ``in_review``."""
    sides = F.array(
        F.struct(F.col("review_suffix").alias("release"), F.lit(True).alias("in_review")),
        F.struct(F.col("baseline_suffix").alias("release"), F.lit(False).alias("in_review")),
    )
    return pairs.select(*DATASET, "table_name", F.inline(sides))


def release_row_changes(qa: ReleaseQa) -> DataFrame:
    """One row for every key value whose rows differ between the baseline and
    the review snapshot of a table with a duplicate key: ``added``,
    ``withdrawn`` or ``changed``, with its row count on each side.

    Rows are equal if all their columns are; NULLs equal each other, as do NaNs.
    Equal rows are counted before the shuffle, so a row repeated very often
    stays small. A table that lacks one of the snapshots is left out.
    """
    pairs = compared_tables(qa, DUPLICATES).filter(F.col("review_suffix") != F.col("baseline_suffix"))
    sides = both_sides(pairs)
    both = (
        existing(qa.store, sides.select(*SNAPSHOT_KEY))
        .join(sides, list(SNAPSHOT_KEY)).groupBy(*DATASET, "table_name").agg(F.count(F.lit(1)).alias("n")).filter("n = 2")
    )
    wanted = materialize(sides.join(both.drop("n"), [*DATASET, "table_name"]).select(*SNAPSHOT_KEY, "in_review"))
    sources = wanted_rows(qa.store, wanted)
    out = []
    for table, spec in keyed_tables(qa.profiles).items():
        if source_of(table)[0] not in sources:
            continue
        rows = sources[source_of(table)[0]].filter(F.col("table_name") == F.lit(table))
        own = [c for c in rows.columns if c not in (*SNAPSHOT_KEY, "in_review")]
        same = rows.groupBy(*DATASET, *own).agg(
            F.count_if("in_review").alias("review_rows"), F.count_if(~F.col("in_review")).alias("baseline_rows")
        )
        keys = same.groupBy(*DATASET, *spec.key_cols).agg(
            F.bool_or(F.col("review_rows") != F.col("baseline_rows")).alias("differs"),
            F.sum("review_rows").alias("review_rows"), F.sum("baseline_rows").alias("baseline_rows"),
        )
        change = (
            F.when(F.col("baseline_rows") == 0, F.lit("added")).when(F.col("review_rows") == 0, F.lit("withdrawn")).otherwise(F.lit("changed"))
        )
        out.append(keys.filter("differs").select(
            *DATASET, F.lit(table).alias("table_name"), *named_key(spec.key_cols), change.alias("change"), "review_rows", "baseline_rows"
        ))
    return union_all(out) if out else qa.spark.createDataFrame(
        [], "database string, schema string, table_name string, event_id string, patient_id string, patient_token_1 string, "
        "patient_token_2 string, change string, review_rows bigint, baseline_rows bigint"
    )


def _filled(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        return value.isNotNull() & (value != F.lit(""))
    if isinstance(field.dataType, (ArrayType, MapType)):
        return value.isNotNull() & (F.size(value) > 0)
    return value.isNotNull()


def column_fill_drift(qa: ReleaseQa) -> DataFrame:
    """Filled values of every column of every table under the volume check,
    in the review and the baseline snapshot, and the change in percentage points.

    NULL, empty text and empty lists are not filled. A table that lacks one of
    the snapshots is left out.
    """
    pairs = compared_tables(qa, VOLUME)
    counts = []
    for rows in wanted_rows(qa.store, materialize(both_sides(pairs).select(*SNAPSHOT_KEY).distinct())).values():
        fields = [f for f in rows.schema.fields if f.name not in SNAPSHOT_KEY]
        filled = [F.count_if(_filled(f)).alias(f"filled_{i}") for i, f in enumerate(fields)]
        columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"filled_{i}").alias("filled")) for i, f in enumerate(fields)])
        per_snapshot = rows.groupBy(*SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("total"), *filled)
        counts.append(per_snapshot.select(*SNAPSHOT_KEY, "total", F.inline(columns)))
    schema = "table_name string, database string, schema string, release string, total bigint, column_name string, filled bigint"
    found = materialize(union_all(counts)) if counts else qa.spark.createDataFrame([], schema)

    def side(name: str) -> DataFrame:
        return found.select(
            *DATASET, "table_name", F.col("release").alias(f"{name}_suffix"), "column_name",
            F.col("filled").alias(f"{name}_filled"), pct("filled", "total").alias(f"{name}_pct"),
        )

    return (
        pairs.join(side("review"), [*DATASET, "table_name", "review_suffix"])
        .join(side("baseline"), [*DATASET, "table_name", "baseline_suffix", "column_name"])
        .select(
            *DATASET, "table_name", "column_name", "review_filled", "baseline_filled", "review_pct", "baseline_pct",
            F.round(F.col("review_pct") - F.col("baseline_pct"), 2).alias("pct_points"),
        )
    )


def event_month_runout(inputs: QaInputs, profiles: dict[str, Profile] | None = None) -> DataFrame:
    """Rows of every event month in every release of every dated table, against
    the table's release before.

    Rows without a date form the month NULL. A month that vanished from a
    release has a row with count 0. A table's first release has nothing to be
    compared with.
    """
    spark, profiles = inputs.registry.sparkSession, profiles or SHIPPED
    dated = check_catalog(spark, profiles).filter(F.col("check") == F.lit(FRESHNESS)).select("profile", "table_name")
    datasets = dataset_profiles(inputs.registry, profiles).join(F.broadcast(dated), "profile")
    wanted = materialize(datasets.join(release_calendar(inputs.history.runs), "database").select(*SNAPSHOT_KEY, "release_order"))
    sources = wanted_rows(inputs.store.only(wanted), wanted)
    months = [
        sources[source_of(table)[0]].filter(F.col("table_name") == F.lit(table))
        .select(*SNAPSHOT_KEY, "release_order", F.trunc(first_present_date(*spec.date_cols), "MM").alias("event_month"))
        for table, spec in dated_tables(profiles).items() if source_of(table)[0] in sources
    ]
    if not months:
        return spark.createDataFrame(
            [], "database string, schema string, table_name string, release string, event_month date, previous_release string, "
            "row_count bigint, previous_count bigint, row_delta bigint, row_delta_pct double"
        )
    counts = materialize(union_all(months).groupBy(*SNAPSHOT_KEY, "release_order", "event_month").agg(F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy(*DATASET, "table_name").orderBy("release_order")
    releases = counts.select(*SNAPSHOT_KEY, "release_order").distinct().select(
        *SNAPSHOT_KEY, F.lag("release").over(in_order).alias("previous_release"), F.lead("release").over(in_order).alias("next_release")
    )
    # A month counts for its own release and as the past of the next one.
    uses = F.array(
        F.struct("release", F.col("n").alias("now"), F.lit(0).cast("bigint").alias("before")),
        F.struct(F.col("next_release").alias("release"), F.lit(0).cast("bigint").alias("now"), F.col("n").alias("before")),
    )
    used = counts.join(releases, list(SNAPSHOT_KEY)).select(*DATASET, "table_name", "event_month", F.inline(uses))
    sums = used.filter(F.col("release").isNotNull()).groupBy(*SNAPSHOT_KEY, "event_month").agg(
        F.sum("now").alias("row_count"), F.sum("before").alias("before")
    )
    before = F.when(F.col("previous_release").isNotNull(), F.col("before"))
    delta = F.col("row_count") - before
    return sums.join(releases, list(SNAPSHOT_KEY)).select(
        *DATASET, "table_name", "release", "event_month", "previous_release", "row_count",
        before.alias("previous_count"), delta.alias("row_delta"), pct(delta, before).alias("row_delta_pct"),
    )


def unlinked_patients(store: SnapshotStore) -> DataFrame:
    """For every event snapshot and every patient table of the same release:
    event rows without a patient, and rows and patients that the patient table lacks.

    A patient is an id or, in token-keyed tables, a pair of tokens with at least
    one present. Events are counted by patient before they meet the patient
    tables, so a placeholder patient with a large share of the rows is one row.
    """
    roster = store.source(PATIENT_SOURCE)
    events = []
    for table, spec in event_specs().items():
        frame = store.frame(table)
        if frame is not None:
            ids = [F.col(c) for c in spec.patient_cols] + [F.lit(None).cast("string")]
            events.append(frame.select(
                *TAGS, F.lit(table).alias("event_table"), F.lit(len(spec.patient_cols) > 1).alias("by_tokens"), ids[0].alias("p1"), ids[1].alias("p2")
            ))
    if roster is None or not events:
        return store.spark.createDataFrame(
            [], "database string, schema string, release string, event_table string, patient_table string, row_count bigint, "
            "unidentified_rows bigint, unlinked_rows bigint, unlinked_patients bigint, unlinked_pct double"
        )
    known = F.col("p1").isNotNull() | F.col("p2").isNotNull()
    patients = union_all(events).groupBy(*TAGS, "event_table", "by_tokens", "p1", "p2").agg(F.count(F.lit(1)).alias("n"))
    both_ids = F.array(
        F.struct(F.lit(False).alias("by_tokens"), F.col("patient_id").alias("p1"), F.lit(None).cast("string").alias("p2")),
        F.struct(F.lit(True).alias("by_tokens"), F.col("patient_token_1").alias("p1"), F.col("patient_token_2").alias("p2")),
    )
    # A patient is in a handful of tables at most, whatever the size of the data.
    listed = roster.select(*TAGS, "table_name", F.inline(both_ids)).filter(known).groupBy(*TAGS, "by_tokens", "p1", "p2").agg(
        F.collect_set("table_name").alias("tables")
    )
    e, r = patients.alias("e"), listed.alias("r")
    same = F.col("e.p1").eqNullSafe(F.col("r.p1")) & F.col("e.p2").eqNullSafe(F.col("r.p2"))
    for c in (*TAGS, "by_tokens"):
        same &= F.col(f"e.{c}") == F.col(f"r.{c}")
    # Each patient counts once for the whole snapshot (NULL) and once for each table that has it.
    tables = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("r.tables", F.array().cast("array<string>")))
    matched = e.join(r, same, "left").select("e.*", F.explode(tables).alias("patient_table"))
    counts = materialize(matched.groupBy(*TAGS, "event_table", "patient_table").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("identified"),
        F.count_if(known).alias("patients"),
    ))
    linked = counts.filter(F.col("patient_table").isNotNull()).select(
        *TAGS, "event_table", "patient_table", F.col("identified").alias("linked_rows"), F.col("patients").alias("linked_patients")
    )
    delivered = roster.select(*TAGS, F.col("table_name").alias("patient_table")).distinct()
    missing_rows = F.col("identified") - F.coalesce("linked_rows", F.lit(0))
    return (
        counts.filter(F.col("patient_table").isNull()).drop("patient_table")
        .join(delivered, list(TAGS))
        .join(linked, [*TAGS, "event_table", "patient_table"], "left")
        .select(
            *TAGS, "event_table", "patient_table", "row_count",
            (F.col("row_count") - F.col("identified")).alias("unidentified_rows"),
            missing_rows.alias("unlinked_rows"),
            (F.col("patients") - F.coalesce("linked_patients", F.lit(0))).alias("unlinked_patients"),
            pct(missing_rows, "row_count").alias("unlinked_pct"),
        )
    )
