"""Release selection: which datasets await QA, and with which releases.

All operators work on the whole registry and history at once; they are set
operations and windows over small control tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from releasegate.functions.manifest import (
    manifest_suffix,
    manifest_table_list,
    table_suffix,
    with_manifest_names,
)
from releasegate.functions.text import strip_ws
from releasegate.plans.profiles import CHECKS, SHIPPED, Profile, profile_aliases

READY = "READY"
NO_METADATA = "NO_METADATA"
SKIPPED_RELEASED = "SKIPPED_RELEASED"
ERROR_SUFFIX = "ERROR_SUFFIX"
HISTORY_ERROR = "ERROR"

# Newest first: start time descending with NULL times last, then run number.
# The last two keys only make ties on both reproducible.
def run_order() -> tuple:
    """Sort keys of a database's runs, newest first."""
    return (
        F.col("run_start_time").desc_nulls_last(),
        F.col("cohort_id").desc_nulls_last(),
        F.col("status").asc_nulls_last(),
        F.col("table_info").asc_nulls_last(),
    )


def normalize_profile_col(fabric, profiles: dict[str, Profile] | None = None):
    """Canonical profile name of a free-text label: stripped and lower-cased;
    known aliases map to their profile; blank becomes NULL; anything else
    passes through as the stripped lower-case text."""
    aliases = profile_aliases(profiles or SHIPPED)
    aliases.setdefault("ht", "ht")
    folded = F.lower(strip_ws(fabric))
    mapped = F.lit(None).cast("string")
    expr = None
    for label, name in sorted(aliases.items()):
        cond = folded == F.lit(label)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    mapped = expr.otherwise(folded) if expr is not None else folded
    return F.when(F.coalesce(folded, F.lit("")) == F.lit(""), F.lit(None).cast("string")).otherwise(mapped)


def normalize_profile(registry: DataFrame, profiles: dict[str, Profile] | None = None) -> DataFrame:
    """One row per registry row: database, schema, raw fabric, canonical profile."""
    return registry.select(
        F.col("Database").alias("database"),
        F.col("Schema").alias("schema"),
        F.col("Fabric").alias("fabric"),
        normalize_profile_col(F.col("Fabric"), profiles).alias("profile"),
    )


def dataset_profiles(registry: DataFrame, profiles: dict[str, Profile] | None = None) -> DataFrame:
    """One row per registry (database, schema) with its profile; when rows of
    one dataset disagree, the greatest profile name wins."""
    return (
        normalize_profile(registry, profiles)
        .groupBy("database", "schema")
        .agg(F.max("profile").alias("profile"))
    )


def pending_datasets(registry: DataFrame, force: bool = False) -> DataFrame:
    """Registry rows whose stripped, case-folded Status is not 'qa done'.

    NULL, blank and every other text are kept; with ``force`` all rows are."""
    if force:
        return registry
    done = F.lower(strip_ws(F.col("Status"))) == F.lit("qa done")
    return registry.filter(~F.coalesce(done, F.lit(False)))


def ranked_runs(history: DataFrame) -> DataFrame:
    """Every run with ``run_rank``: 1 for its database's newest run."""
    w = Window.partitionBy("database").orderBy(*run_order())
    return history.withColumn("run_rank", F.row_number().over(w))


def latest_runs(history: DataFrame) -> DataFrame:
    """Each database's newest and second-newest run (``run_rank`` 1 and 2).

    Exact repeated rows are separate runs. The rank filter right after the
    window lets Spark keep only two rows per database before the shuffle."""
    return ranked_runs(history).filter(F.col("run_rank") <= 2).select(
        "database",
        F.col("run_rank").cast("int").alias("run_rank"),
        "cohort_id",
        "status",
        "table_info",
        F.col("run_start_time").cast("timestamp").alias("run_start_time"),
    )


def parse_manifest(history: DataFrame) -> DataFrame:
    """The table names of each run's manifest, in written order."""
    return with_manifest_names(history.select("database", "cohort_id", "table_info"))


def table_suffixes(history: DataFrame) -> DataFrame:
    """One row per (run, manifest name) with its position (from 1) and suffix."""
    named = with_manifest_names(history.select("database", "cohort_id", "table_info"))
    exploded = named.select(
        "database", "cohort_id", F.posexplode("names").alias("pos", "table_name")
    )
    return exploded.select(
        "database",
        "cohort_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "table_name",
        table_suffix("table_name").alias("suffix"),
    )


def manifest_suffixes(history: DataFrame) -> DataFrame:
    """Each run's release suffix (see :func:`manifest_suffix`)."""
    named = with_manifest_names(history.select("database", "cohort_id", "table_info"))
    return named.select(
        "database", "cohort_id", "table_info", manifest_suffix("table_info", "names").alias("suffix")
    )


def manifest_table_lists(history: DataFrame) -> DataFrame:
    """Each run's manifest as a comma-joined table list."""
    named = with_manifest_names(history.select("database", "cohort_id", "table_info"))
    return named.select("database", "cohort_id", manifest_table_list("names").alias("tables"))


def _with_run_facts(history: DataFrame) -> DataFrame:
    """Ranked runs with stripped status, suffix and table list."""
    named = with_manifest_names(
        history.select("database", "cohort_id", "status", "table_info", "run_start_time")
    )
    return ranked_runs(named).select(
        "database",
        "cohort_id",
        "run_rank",
        strip_ws(F.col("status")).alias("state"),
        manifest_suffix("table_info", F.col("names")).alias("suffix"),
        manifest_table_list(F.col("names")).alias("tables"),
    )


def _database_runs(facts: DataFrame) -> DataFrame:
    """Per database, from ranked run facts: the two newest runs and the
    review and baseline runs, in one window and one aggregation.

    Review: the newest run whose stripped status is exactly 'QA'. Baseline,
    the first rule that yields a suffix: (1) the newest 'LATEST' run that
    has one; (2) the run right after the review run, whatever its status
    (one run only); (3) the newest non-QA run that has one.
    """
    is_qa = F.coalesce(F.col("state") == F.lit("QA"), F.lit(False))
    w = Window.partitionBy("database")
    with_review = facts.withColumn("review_rank", F.min(F.when(is_qa, F.col("run_rank"))).over(w))

    def pick(cond):
        return F.min(F.when(cond, F.struct("run_rank", "suffix", "cohort_id", "tables", "state")))

    has_suffix = F.col("suffix").isNotNull()
    agg = with_review.groupBy("database").agg(
        pick(F.col("run_rank") == 1).alias("r1"),
        pick(F.col("run_rank") == 2).alias("r2"),
        pick(F.col("run_rank") == F.col("review_rank")).alias("review"),
        pick(F.coalesce(F.col("state") == F.lit("LATEST"), F.lit(False)) & has_suffix).alias("rule1"),
        pick(F.col("run_rank") == F.col("review_rank") + 1).alias("rule2"),
        pick(~is_qa & has_suffix).alias("rule3"),
    )
    baseline = (
        F.when(F.col("rule1").isNotNull(), F.col("rule1"))
        .when(F.col("rule2.suffix").isNotNull(), F.col("rule2"))
        .when(F.col("rule3").isNotNull(), F.col("rule3"))
    )
    return agg.select(
        "database",
        "r1",
        "r2",
        F.col("review").isNotNull().alias("has_qa"),
        F.col("review.suffix").alias("review_suffix"),
        baseline.getField("suffix").alias("baseline_suffix"),
        F.when(F.col("review.suffix").isNotNull(), F.col("review.cohort_id")).alias("review_cohort_id"),
        baseline.getField("cohort_id").alias("baseline_cohort_id"),
        F.col("review.tables").alias("review_tables"),
        baseline.getField("tables").alias("baseline_tables"),
    )


def resolve_release_pair(history: DataFrame) -> DataFrame:
    """Release under review and baseline release for every database with a
    run whose stripped status is exactly 'QA' (rules in :func:`_database_runs`).
    One window and one aggregation over the whole history."""
    return _database_runs(_with_run_facts(history)).filter(F.col("has_qa")).select(
        "database", "review_suffix", "baseline_suffix", "review_cohort_id", "baseline_cohort_id"
    )


def gate_datasets(
    pending: DataFrame, history: DataFrame, history_errors: DataFrame | None = None
) -> DataFrame:
    """Gate decision for each distinct pending (database, schema).

    outcome, first match wins: ERROR when the database's history could not be
    read; NO_METADATA without runs; SKIPPED_RELEASED when the newest run's
    stripped status is not exactly 'QA'; ERROR_SUFFIX when a suffix is
    unresolved; else READY.
    """
    return gate_details(pending, history, history_errors).select(
        "database",
        "schema",
        "outcome",
        "newest_cohort_id",
        "previous_cohort_id",
        "review_suffix",
        "baseline_suffix",
    )


def gate_details(
    pending: DataFrame,
    history: DataFrame,
    history_errors: DataFrame | None = None,
    profiles: dict[str, Profile] | None = None,
) -> DataFrame:
    """:func:`gate_datasets` with the provenance the reports need (run ids
    and comma-joined manifests of the runs involved) and each dataset's
    profile (the greatest over its pending rows)."""
    datasets = pending.groupBy(
        F.col("Database").alias("database"), F.col("Schema").alias("schema")
    ).agg(F.max(normalize_profile_col(F.col("Fabric"), profiles)).alias("profile"))
    runs = _database_runs(_with_run_facts(history))
    joined = datasets.join(runs, "database", "left")
    if history_errors is not None:
        failed = history_errors.select("database", F.lit(True).alias("history_failed")).distinct()
        joined = joined.join(failed, "database", "left")
    else:
        joined = joined.withColumn("history_failed", F.lit(None).cast("boolean"))
    outcome = (
        F.when(F.coalesce(F.col("history_failed"), F.lit(False)), F.lit(HISTORY_ERROR))
        .when(F.col("r1").isNull(), F.lit(NO_METADATA))
        .when(~F.coalesce(F.col("r1.state") == F.lit("QA"), F.lit(False)), F.lit(SKIPPED_RELEASED))
        .when(F.col("review_suffix").isNull() | F.col("baseline_suffix").isNull(), F.lit(ERROR_SUFFIX))
        .otherwise(F.lit(READY))
    )
    decided = joined.withColumn("outcome", outcome)
    resolved = F.col("outcome").isin(READY, ERROR_SUFFIX)
    return decided.select(
        "database",
        "schema",
        "outcome",
        F.col("r1.cohort_id").alias("newest_cohort_id"),
        F.col("r2.cohort_id").alias("previous_cohort_id"),
        F.when(resolved, F.col("review_suffix")).alias("review_suffix"),
        F.when(resolved, F.col("baseline_suffix")).alias("baseline_suffix"),
        F.when(resolved, F.col("review_cohort_id")).alias("review_cohort_id"),
        F.when(resolved, F.col("baseline_cohort_id")).alias("baseline_cohort_id"),
        F.col("r1.tables").alias("newest_tables"),
        F.col("r2.tables").alias("previous_tables"),
        "review_tables",
        "baseline_tables",
        "profile",
    )


def check_catalog(spark: SparkSession, profiles: dict[str, Profile]) -> DataFrame:
    """The checks every profile prescribes, as a small configuration table:
    profile, check, table_name, optional, and the spec fields reports need."""
    rows = []
    for p in profiles.values():
        for t in p.tables:
            for check in t.checks():
                rows.append(
                    (
                        p.name,
                        check,
                        t.name,
                        t.optional,
                        t.duplicate_prefix,
                        t.date_label,
                        p.review_label(t.date_label) if t.date_label else None,
                        p.baseline_label(t.date_label) if t.date_label else None,
                    )
                )
    return spark.createDataFrame(
        rows,
        "profile string, check string, table_name string, optional boolean, "
        "duplicate_prefix string, date_label string, review_label string, baseline_label string",
    )


def assign_checks(
    ready: DataFrame,
    profiles: dict[str, Profile] | None = None,
    default_profile: str | None = None,
) -> DataFrame:
    """Each check and table a ready dataset's profile prescribes.

    ``ready`` has database, schema, profile. A profile lacking a check gets
    the default profile's tables for it when ``default_profile`` is given;
    otherwise one row per missing check with table_name NULL and the error
    'no checks for profile <profile>'.
    """
    return check_assignments(ready, profiles, default_profile).select(
        "database", "schema", "profile", "check", "table_name", "optional", "error"
    )


def check_assignments(
    ready: DataFrame,
    profiles: dict[str, Profile] | None = None,
    default_profile: str | None = None,
) -> DataFrame:
    """:func:`assign_checks` plus ``spec_profile``, the profile whose table
    spec applies (the default profile for filled-in checks)."""
    profiles = profiles or SHIPPED
    spark = ready.sparkSession
    # The catalog is configuration: a few rows per declared profile table.
    catalog = F.broadcast(check_catalog(spark, profiles))
    base = ready.select("database", "schema", "profile")
    assigned = base.join(catalog, "profile", "inner").withColumn("spec_profile", F.col("profile"))
    wanted = base.withColumn("check", F.explode(F.array(*[F.lit(c) for c in CHECKS])))
    lacking = wanted.join(
        assigned.select("database", "schema", "check").distinct(),
        ["database", "schema", "check"],
        "left_anti",
    )
    columns = ["database", "schema", "profile", "spec_profile", "check", "table_name", "optional", "error"]
    out = assigned.withColumn("error", F.lit(None).cast("string")).select(*columns)
    if default_profile is not None:
        fallback = (
            catalog.filter(F.col("profile") == F.lit(default_profile))
            .withColumnRenamed("profile", "spec_profile")
        )
        filled = lacking.join(fallback, "check", "inner").withColumn("error", F.lit(None).cast("string"))
        out = out.unionByName(filled.select(*columns))
        lacking = lacking.join(fallback.select("check").distinct(), "check", "left_anti")
    errors = lacking.select(
        "database",
        "schema",
        "profile",
        F.lit(None).cast("string").alias("spec_profile"),
        "check",
        F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("boolean").alias("optional"),
        F.concat(F.lit("no checks for profile "), F.coalesce(F.col("profile"), F.lit("NULL"))).alias("error"),
    )
    return out.unionByName(errors)
