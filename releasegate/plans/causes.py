"""Why a table drifted: the values that explain a changed row count, and measures whose
distribution shifted while counts look normal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from releasegate.functions.dates import first_present_date
from releasegate.functions.numbers import rounded_ratio
from releasegate.plans.backfill import release_calendar
from releasegate.plans.compare import both_sides, compared_tables
from releasegate.plans.profiles import VOLUME
from releasegate.plans.run import ReleaseQa
from releasegate.plans.snapshots import event_specs, wanted_rows
from releasegate.session import materialize, union_all
from releasegate.sources.snapshots import EVENT_SOURCES, SNAPSHOT_KEY

TABLE = ["database", "schema", "table_name"]
EXPLAINING = (
    "ndc_code", "days_supply", "claim_status", "procedure_code", "drg_code", "place_of_service", "claim_type", "encounter_type", "gender", "geo_code",
)
MOST_CAUSES = 10
MEASURES = ("days_supply", "quantity_dispensed", "paid_amount", "allowed_amount", "total_charge", "line_count", "claim_total", "line_charge")
# Rank error of a quantile sketch of this size: under 0.4%.
SKETCH_SIZE = 1000
# Distributions are compared at this many quantiles of each side.
COMPARED = 400
CAUSES_SCHEMA = (
    "database string, schema string, table_name string, column_name string, value string, review_rows bigint, baseline_rows bigint, excess_rows double, cause_rank int"
)
SHIFT_SCHEMA = (
    "database string, schema string, table_name string, measure string, review_values bigint, baseline_values bigint, review_median double, baseline_median double, distance double"
)


def drift_causes(qa: ReleaseQa) -> DataFrame:
    """The ten values that contribute most to the row drift of each table with an alert.

    A value's excess is what it has beyond the rows it would have had if it had drifted
    like the whole table. Values of all explaining columns are ranked together: the
    greatest excess first if the table grew, the least if it shrank. Every row is
    read once and counted by value before anything is shuffled.
    """
    alerted = qa.only(VOLUME).row_delta_alerts.select(*TABLE).distinct()
    pairs = materialize(compared_tables(qa, VOLUME).join(alerted, TABLE))
    sides = materialize(both_sides(pairs).select(*SNAPSHOT_KEY, "in_review"))
    dates = {table: spec.date_cols for table, spec in event_specs(qa.profiles).items() if spec.date_cols}
    counts = []
    for source, rows in wanted_rows(qa.store, sides).items():
        values = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in EXPLAINING if c in rows.columns]
        day = next((first_present_date(*dates[table]) for table, s in EVENT_SOURCES.items() if s == source and table in dates), None)
        if day is not None:
            values.append(F.struct(F.lit("event_month").alias("column_name"), F.trunc(day, "MM").cast("string").alias("value")))
        # The row itself counts under no column.
        values.append(F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("value")))
        counts.append(rows.select(*TABLE, "in_review", F.inline(F.array(*values))).groupBy(*TABLE, "column_name", "value").agg(
            F.count_if("in_review").alias("review_rows"), F.count_if(~F.col("in_review")).alias("baseline_rows")
        ))
    if not counts:
        return qa.spark.createDataFrame([], CAUSES_SCHEMA)
    found = materialize(union_all(counts))
    whole = found.filter(F.col("column_name").isNull()).select(*TABLE, F.col("review_rows").alias("review_total"), F.col("baseline_rows").alias("baseline_total"))
    exact = F.col("review_rows").cast("decimal(19,0)") * F.col("baseline_total") - F.col("baseline_rows").cast("decimal(19,0)") * F.col("review_total")
    grew = F.col("review_total") > F.col("baseline_total")
    ranked = found.filter(F.col("column_name").isNotNull()).join(whole, TABLE).withColumn("excess", exact).withColumn(
        "cause_rank", F.rank().over(Window.partitionBy(*TABLE).orderBy(F.when(grew, -F.col("excess")).otherwise(F.col("excess"))))
    )
    return ranked.filter(F.col("cause_rank") <= MOST_CAUSES).select(
        *TABLE, "column_name", "value", "review_rows", "baseline_rows", rounded_ratio("excess", "baseline_total").alias("excess_rows"), "cause_rank"
    )


def _first_deliveries(qa: ReleaseQa, pairs: DataFrame) -> DataFrame | None:
    """``key`` (as text) of every event of the compared tables, with the day of the
    first dated release that holds it."""
    calendar = release_calendar(qa.inputs.history.runs).select("database", "release", F.to_date("released_at").alias("released_on"), "release_order")
    wanted = materialize(pairs.select(*TABLE).join(calendar, "database").select(*SNAPSHOT_KEY, "released_on", "release_order"))
    sources = wanted_rows(qa.inputs.store.only(wanted), wanted)
    first = F.min_by("released_on", "release_order").alias("released_on")
    keyed = [
        sources[EVENT_SOURCES[table]].select(*TABLE, _key(spec.key_cols), "released_on", "release_order").groupBy(*TABLE, "key").agg(first)
        for table, spec in event_specs(qa.profiles).items() if spec.key_cols and spec.date_cols and EVENT_SOURCES[table] in sources
    ]
    return union_all(keyed) if keyed else None


def _key(columns: tuple[str, ...]) -> Column:
    """A duplicate key as one text in which NULL differs from every value."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in columns])).alias("key")


def value_shift(qa: ReleaseQa) -> DataFrame:
    """Medians of every measure of the event tables in both releases, and how far apart
    the two distributions are: the greatest difference between their shares of values
    up to any limit.

    ``delay_days`` is the time from an event to the first release that holds it. Both
    sides are summarised by mergeable quantile sketches, so a table's values are never
    sorted or gathered. A table that lacks one of the releases is left out.
    """
    pairs = compared_tables(qa, VOLUME).filter(F.col("table_name").isin(list(EVENT_SOURCES)))
    sides = materialize(both_sides(pairs).select(*SNAPSHOT_KEY, "in_review"))
    first = _first_deliveries(qa, pairs)
    specs, values = event_specs(qa.profiles), []
    for source, rows in wanted_rows(qa.store, sides).items():
        table = next(t for t, s in EVENT_SOURCES.items() if s == source)
        measures = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES if m in rows.columns]
        # A table without measures still shows that a snapshot exists.
        measures.append(F.struct(F.lit(None).cast("string").alias("measure"), F.lit(None).cast("double").alias("value")))
        values.append(rows.select(*TABLE, "in_review", F.inline(F.array(*measures))))
        spec = specs[table]
        if spec.key_cols and spec.date_cols:
            dated = rows.select(*TABLE, "in_review", _key(spec.key_cols), first_present_date(*spec.date_cols).alias("day"))
            delay = F.datediff("released_on", "day").cast("double")
            values.append(dated.join(first, [*TABLE, "key"], "left").select(*TABLE, "in_review", F.lit("delay_days").alias("measure"), delay.alias("value")))
    if not values:
        return qa.spark.createDataFrame([], SHIFT_SCHEMA)
    value = F.when(~F.isnan("value"), F.col("value"))
    per_side = materialize(union_all(values).groupBy(*TABLE, "measure", "in_review").agg(
        F.count(value).alias("n"), F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias("sketch")
    ))

    per_side = per_side.filter(F.col("measure").isNotNull())
    ranks = F.array(*[F.lit(i / COMPARED) for i in range(1, COMPARED + 1)])
    points = per_side.filter("n > 0").withColumn("points", F.kll_sketch_get_quantile_double("sketch", ranks)).drop("sketch")
    # The share of a side's values up to a limit is that of its quantiles.
    up_to = Window.partitionBy(*TABLE, "measure").orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
    shares = [F.count_if(side).over(up_to) / COMPARED for side in (F.col("in_review"), ~F.col("in_review"))]
    distances = points.select(*TABLE, "measure", "in_review", F.explode("points").alias("value")).withColumn("apart", F.abs(shares[0] - shares[1]))
    distance = distances.groupBy(*TABLE, "measure").agg(F.max("apart").alias("distance"), F.count_distinct("in_review").alias("sides"))

    def side(name: str, in_review: bool) -> DataFrame:
        own = per_side.filter(F.col("in_review") == F.lit(in_review))
        median = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))
        return own.select(*TABLE, "measure", F.col("n").alias(f"{name}_values"), median.alias(f"{name}_median"))

    both = side("review", True).join(side("baseline", False), [*TABLE, "measure"]).join(distance, [*TABLE, "measure"], "left")
    return both.select(
        *TABLE, "measure", "review_values", "baseline_values", "review_median", "baseline_median", F.when(F.col("sides") == 2, F.col("distance")).alias("distance")
    )
