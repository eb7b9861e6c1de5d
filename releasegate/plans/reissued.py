"""Patients who got a new id between two releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from releasegate.functions.dates import first_present_date
from releasegate.plans.compare import both_sides, compared_tables
from releasegate.plans.profiles import FRESHNESS, PATIENT_ID
from releasegate.plans.run import ReleaseQa
from releasegate.plans.snapshots import event_specs, wanted_rows
from releasegate.session import materialize, union_all
from releasegate.sources.snapshots import EVENT_SOURCES

DATASET = ["database", "schema"]
CODES = ("ndc_code", "procedure_code", "drg_code", "place_of_service")
LEAST_SHARED = 3
TRACES_SCHEMA = "database string, schema string, in_review boolean, patient_id string, trace string"


def patient_traces(qa: ReleaseQa) -> DataFrame:
    """What patients told by an id left in both releases: a ``trace`` for each distinct
    table, event date and code. Rows that lack one of these or the patient have none."""
    sides = materialize(both_sides(compared_tables(qa, FRESHNESS)))
    sources, found = wanted_rows(qa.store, sides), []
    for table, spec in event_specs(qa.profiles).items():
        rows = sources.get(EVENT_SOURCES[table])
        code = rows and next((c for c in CODES if c in rows.columns), None)
        if code and spec.patient_cols == PATIENT_ID:
            day = first_present_date(*spec.date_cols)
            complete = rows.filter(F.col("patient_id").isNotNull() & day.isNotNull() & F.col(code).isNotNull())
            found.append(complete.select(*DATASET, "in_review", "patient_id", F.to_json(F.array(F.lit(table), day.cast("string"), F.col(code))).alias("trace")))
    return union_all(found).distinct() if found else qa.spark.createDataFrame([], TRACES_SCHEMA)


def reissued_patients(traces: DataFrame) -> DataFrame:
    """Pairs of an old patient, known in the baseline only, and a new one, known in the
    review release only, who share at least three traces and half of all they have.

    Such patients must share one of their rarest traces, so only those are matched: of
    ``n`` traces, all but as many as the two must share, and one more. A drug that very
    many got on one day is rarely among them. Pairs found so are compared in full.
    """
    by_patient = traces.groupBy(*DATASET, "patient_id").agg(F.bool_or("in_review").alias("now"), F.bool_or(~F.col("in_review")).alias("before"), F.count("*").alias("n"))
    moved = by_patient.filter((F.col("now") != F.col("before")) & (F.col("n") >= LEAST_SHARED)).select(*DATASET, "patient_id", "n")
    own = materialize(traces.join(moved, [*DATASET, "patient_id"]))
    common = own.groupBy(*DATASET, "trace").agg(F.count("*").alias("holders"), F.count_if("in_review").alias("new_holders"))
    # A trace that only one side holds can't match.
    shared = own.join(common.filter("new_holders > 0 and new_holders < holders"), [*DATASET, "trace"])
    missing = F.col("n") - F.count("*").over(Window.partitionBy(*DATASET, "patient_id"))
    needed = F.greatest(F.lit(LEAST_SHARED), F.ceil(F.col("n") / 2))
    rarest = F.row_number().over(Window.partitionBy(*DATASET, "patient_id").orderBy("holders", "trace"))
    searched = shared.withColumn("place", rarest + missing).filter(F.col("place") <= F.col("n") - needed + 1)

    def side(rows: DataFrame, name: str, in_review: bool) -> DataFrame:
        return rows.filter(F.col("in_review") == F.lit(in_review)).select(*DATASET, "trace", F.col("patient_id").alias(f"{name}_patient_id"), F.col("n").alias(f"{name}_n"))

    ids = ["old_patient_id", "new_patient_id"]
    pairs = side(searched, "old", False).join(side(searched, "new", True), [*DATASET, "trace"]).select(*DATASET, *ids, "old_n", "new_n").distinct()
    both = pairs.join(side(shared, "old", False).drop("old_n"), [*DATASET, "old_patient_id"]).join(side(shared, "new", True).drop("new_n"), [*DATASET, "new_patient_id", "trace"])
    counted = both.groupBy(*DATASET, *ids, "old_n", "new_n").agg(F.count("*").alias("shared_traces"))
    every = F.col("old_n") + F.col("new_n") - F.col("shared_traces")
    return counted.filter((F.col("shared_traces") >= LEAST_SHARED) & (2 * F.col("shared_traces") >= every)).select(*DATASET, *ids, "shared_traces", (F.col("shared_traces") / every).alias("similarity"))
