"""Claims on days when their patient had no coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from releasegate.functions.dates import first_present_date
from releasegate.plans.profiles import FRESHNESS
from releasegate.plans.run import ReleaseQa
from releasegate.plans.snapshots import event_specs, wanted_rows
from releasegate.session import materialize, union_all
from releasegate.sources.snapshots import PATIENT_SOURCE, SNAPSHOT_KEY, TAGS, source_of

# Days beyond every date, for coverage that is open to one side.
ALWAYS = 10_000_000
PATIENT = ("by_tokens", "p1", "p2")
SCHEMA = (
    "database string, schema string, table_name string, event_id string, patient_id string, patient_token_1 string, "
    "patient_token_2 string, event_date date, row_count bigint, days_outside int"
)


def merged_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """``spans (start, end)`` in whole days, both included, with overlapping,
    repeated and adjoining ones of the same ``keys`` made one."""
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.coalesce(F.col("start") > before + 1, F.lit(True)).cast("int"))
    numbered = opened.withColumn("number", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "number").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("number")


def _same(left: str, right: str, columns: tuple[str, ...]) -> Column:
    same = F.lit(True)
    for c in columns:
        same &= F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return same


def claims_outside_coverage(qa: ReleaseQa) -> DataFrame:
    """Claims of the releases under review that fall outside their patient's coverage,
    with the number of days to the nearest covered day.

    Coverage comes from the table that the profile names for it. Rows without patient
    or date and patients without any covered day are left out. Each patient's days are
    compared with the merged spans first, so a placeholder patient with a large share
    of the claims counts once a day; claims then meet only the days found outside.
    """
    tables = {p.name: p.coverage_table for p in qa.profiles.values() if p.coverage_table}
    if not tables:
        return qa.spark.createDataFrame([], SCHEMA)
    coverage_table = F.create_map(*[F.lit(x) for pair in tables.items() for x in pair])[F.col("spec_profile")]
    reviewed = qa.only(FRESHNESS).work.filter(F.col("side") == F.lit("review")).select("database", "schema", F.col("suffix").alias("release"), "table_name", coverage_table.alias("coverage"))
    reviewed = materialize(reviewed.filter(F.col("coverage").isNotNull()).distinct())
    wanted = materialize(reviewed.select(*SNAPSHOT_KEY).union(reviewed.select(F.col("coverage").alias("table_name"), *TAGS)).distinct())
    sources = wanted_rows(qa.inputs.store.only(wanted), wanted)

    ids = F.array(
        F.struct(F.lit(False).alias("by_tokens"), F.col("patient_id").alias("p1"), F.lit(None).cast("string").alias("p2")),
        F.struct(F.lit(True).alias("by_tokens"), F.col("patient_token_1").alias("p1"), F.col("patient_token_2").alias("p2")),
    )
    known = F.col("p1").isNotNull() | F.col("p2").isNotNull()
    claims = []
    for table, spec in event_specs(qa.profiles).items():
        rows = sources.get(source_of(table)[0])
        if rows is None or not spec.date_cols:
            continue
        event_id = next(t.event_id for p in qa.profiles.values() for t in p.tables if t.name == table)
        second = F.col(spec.patient_cols[1]) if len(spec.patient_cols) > 1 else F.lit(None).cast("string")
        claims.append(rows.filter(F.col("table_name") == F.lit(table)).select(
            *SNAPSHOT_KEY, F.col(event_id).cast("string").alias("event_id"), F.lit(len(spec.patient_cols) > 1).alias("by_tokens"),
            F.col(spec.patient_cols[0]).alias("p1"), second.alias("p2"), first_present_date(*spec.date_cols).alias("event_date"),
        ))
    if not claims or PATIENT_SOURCE not in sources:
        return qa.spark.createDataFrame([], SCHEMA)
    dated = union_all(claims).filter(known & F.col("event_date").isNotNull())

    start, end = F.coalesce(F.unix_date("coverage_start"), F.lit(-ALWAYS)), F.coalesce(F.unix_date("coverage_end"), F.lit(ALWAYS))
    spans = sources[PATIENT_SOURCE].select(*TAGS, start.alias("start"), end.alias("end"), F.inline(ids)).filter(known & (F.col("start") <= F.col("end")))
    spans = merged_spans(spans, [*TAGS, *PATIENT])
    days = dated.select(*TAGS, *PATIENT, "event_date").distinct()
    day = F.unix_date("d.event_date")
    away = F.greatest(F.col("s.start") - day, day - F.col("s.end"), F.lit(0))
    outside = (
        days.alias("d").join(spans.alias("s"), _same("d", "s", (*TAGS, *PATIENT)))
        .groupBy(*[F.col(f"d.{c}") for c in (*TAGS, *PATIENT, "event_date")]).agg(F.min(away).alias("days_outside")).filter("days_outside > 0")
    )
    found = dated.alias("c").join(outside.alias("o"), _same("c", "o", (*TAGS, *PATIENT, "event_date"))).select("c.*", "o.days_outside")
    tokens = F.col("by_tokens")
    return found.groupBy("database", "schema", "table_name", "event_id", *PATIENT, "event_date", "days_outside").agg(F.count("*").alias("row_count")).select(
        "database", "schema", "table_name", "event_id", F.when(~tokens, F.col("p1")).alias("patient_id"), F.when(tokens, F.col("p1")).alias("patient_token_1"),
        F.when(tokens, F.col("p2")).alias("patient_token_2"), "event_date", "row_count", F.col("days_outside").cast("int").alias("days_outside"),
    )
