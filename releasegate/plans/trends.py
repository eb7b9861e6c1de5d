"""What a dataset's past releases say about its newest one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DATASET_TABLE = ["database", "schema", "table_name"]
# Earlier values that a series needs before drift can be called unusual.
LEAST_EARLIER = 3
# Drift is unusual beyond this many points, and this many times the usual spread.
LEAST_POINTS = 2
SPREADS = 3


def _middle_sum(values: Column) -> Column:
    """Twice the median of an array of whole numbers."""
    ordered, n = F.array_sort(values), F.size(values)
    return F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))


def unusual_drift(deltas: DataFrame, calendar: DataFrame) -> DataFrame:
    """Tell drift that breaks with a series from its steady growth.

    ``deltas`` holds the volume changes of every consecutive release pair, ``calendar``
    the order of each database's releases. A value is compared with the median of all
    earlier ones of its dataset, table and measure, and with their median distance from
    it, so one odd release doesn't spoil the comparison and later releases change no
    earlier result. Percentages have two decimals and are compared as whole numbers.
    """
    measures = F.array(
        F.struct(F.lit("rows").alias("measure"), F.col("row_delta_pct").alias("drift_pct")),
        F.struct(F.lit("patients").alias("measure"), F.col("patient_delta_pct").alias("drift_pct")),
    )
    order = calendar.select("database", F.col("release").alias("review_release"), "release_order")
    series = (
        deltas.filter(F.col("version") == F.lit("new")).join(order, ["database", "review_release"])
        .select(*DATASET_TABLE, "review_release", "release_order", F.inline(measures)).filter(F.col("drift_pct").isNotNull())
        .withColumn("cents", F.round(F.col("drift_pct") * 100).cast("bigint"))
    )
    before = Window.partitionBy(*DATASET_TABLE, "measure").orderBy("release_order").rowsBetween(Window.unboundedPreceding, -1)
    # As many values as the dataset has releases.
    earlier = series.withColumn("earlier", F.collect_list("cents").over(before)).withColumn("middle", F.when(F.size("earlier") >= LEAST_EARLIER, _middle_sum(F.col("earlier"))))
    spread = F.when(F.col("middle").isNotNull(), _middle_sum(F.transform("earlier", lambda v: F.abs(2 * v - F.col("middle")))))
    distance = 2 * F.abs(2 * F.col("cents") - F.col("middle"))
    return earlier.withColumn("spread", spread).select(
        *DATASET_TABLE, "measure", "review_release", "drift_pct", (F.col("middle") / 200).alias("expected_pct"), (F.col("spread") / 400).alias("spread"),
        ((distance > 400 * LEAST_POINTS) & (distance > SPREADS * F.col("spread"))).alias("unusual"),
    )


def expected_final_claims(runout: DataFrame, calendar: DataFrame) -> DataFrame:
    """How many claims each event month will have once late claims are in.

    ``runout`` holds each release's ``row_count`` by event month, ``calendar`` the date
    of each database's releases. Event months of the same age fill up alike: the growth
    from one month of age to the next is taken over all event months that were seen at
    both, and a month's completion factor is the product of the growths still to come.
    """
    def month(day: str) -> Column:
        return F.year(day) * 12 + F.month(day)

    dated = runout.join(calendar.select("database", "release", "released_at", "release_order"), ["database", "release"])
    dated = dated.withColumn("at", month("released_at"))
    releases = dated.groupBy(*DATASET_TABLE, "at").agg(F.max_by("release", "release_order").alias("release"))
    by_month = Window.partitionBy(*DATASET_TABLE).orderBy("at")
    counted = releases.withColumn("after", F.lead("at").over(by_month)).withColumn("before", F.lag("at").over(by_month))
    age = F.col("at") - month("event_month")
    rows = dated.join(counted, [*DATASET_TABLE, "at", "release"]).withColumn("age_months", age).filter("age_months >= 0")

    # A count is the start of one step of age and the end of the step before.
    steps = F.array(
        F.when(F.col("after") == F.col("at") + 1, F.struct(F.col("age_months").alias("age"), F.col("row_count").alias("start"), F.lit(0).cast("bigint").alias("end"))),
        F.when((F.col("before") == F.col("at") - 1) & (F.col("age_months") > 0), F.struct((F.col("age_months") - 1).alias("age"), F.lit(0).cast("bigint").alias("start"), F.col("row_count").alias("end"))),
    )
    sums = rows.select(*DATASET_TABLE, F.inline(F.array_compact(steps))).groupBy(*DATASET_TABLE, "age").agg(F.sum("start").alias("start"), F.sum("end").alias("end"))
    growth = sums.select(*DATASET_TABLE, F.col("age").alias("age_months"), F.when((F.col("start") > 0) & (F.col("end") > 0), F.col("end") / F.col("start")).otherwise(F.lit(1.0)).alias("growth"))

    newest = rows.filter(F.col("after").isNull() & (F.col("row_count") > 0)).select(*DATASET_TABLE, "event_month", "release", "age_months", "row_count")
    still_to_come = Window.partitionBy(*DATASET_TABLE).orderBy(F.desc("age_months")).rangeBetween(Window.unboundedPreceding, 0)
    both = newest.unionByName(growth, allowMissingColumns=True).withColumn("completion_factor", F.coalesce(F.product("growth").over(still_to_come), F.lit(1.0)))
    return both.filter(F.col("event_month").isNotNull()).select(
        *DATASET_TABLE, "event_month", "release", F.col("age_months").cast("int").alias("age_months"), "row_count", "completion_factor",
        (F.col("row_count") * F.col("completion_factor")).alias("expected_rows"),
    )
