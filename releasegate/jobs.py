"""Ready-made jobs over a folder of input tables.

Every job takes ``(spark, directory)``: the folder holds ``qa_registry``,
``cohort_runs`` and the snapshot sources as Parquet tables. Jobs return a
DataFrame; writing jobs also persist their reports. Two session settings
tune them:

* ``spark.releasegate.checkedAt`` - the run timestamp (ISO text); the
  current time when unset.
* ``spark.releasegate.reportRoot`` - where writing jobs put reports; by
  default a new folder under the cluster's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasegate.operators import alerts as A
from releasegate.operators import checks as C
from releasegate.operators import releases as R
from releasegate.plans import alert_history as alerts_over_time
from releasegate.plans import causes, compare, coverage, coverage_gaps, trends, turnover
from releasegate.plans import claim_history as history
from releasegate.plans import likely_keys as keys
from releasegate.plans import snapshots as S
from releasegate.plans.backfill import ReleaseBackfill, release_calendar
from releasegate.plans.backfill import release_drift_trend as backfill_trend
from releasegate.plans.deliver import deliver_messages, resume_inputs, run_qa as deliver_run
from releasegate.plans.file_checks import read_check_queries
from releasegate.plans.profiles import HT, KRD, PLAID, TOKENS, Profile, TableSpec
from releasegate.plans.run import QaInputs, ReleaseQa
from releasegate.session import checkpoint_dir
from releasegate.sources.registry import read_registry as load_registry
from releasegate.sources.snapshots import SnapshotStore
from releasegate.streaming import gate as SG
from releasegate.streaming import snapshots as SS
from releasegate.streaming.sources import read_stream, stream_location

CHECKED_AT_CONF = "spark.releasegate.checkedAt"
REPORT_ROOT_CONF = "spark.releasegate.reportRoot"


def checked_at(spark: SparkSession) -> dt.datetime:
    """The run timestamp: the configured one, else the current second."""
    text = spark.conf.get(CHECKED_AT_CONF, None)
    if text:
        return dt.datetime.fromisoformat(text)
    return dt.datetime.now().replace(microsecond=0)


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A new folder for a job's files: under the configured report root, or
    under the cluster's shared checkpoint folder."""
    base = spark.conf.get(REPORT_ROOT_CONF, None) or checkpoint_dir(spark)
    if not base:
        raise ValueError(f"set {REPORT_ROOT_CONF} or spark.checkpoint.dir to a shared folder")
    return f"{base.rstrip('/')}/releasegate-{purpose}-{uuid.uuid4().hex[:12]}"


def _inputs(spark: SparkSession, directory: str) -> QaInputs:
    return QaInputs.from_directory(spark, directory)


def _run(spark: SparkSession, directory: str, **kwargs) -> ReleaseQa:
    return ReleaseQa(_inputs(spark, directory), checked_at(spark), **kwargs)


def _registry(spark: SparkSession, directory: str) -> DataFrame:
    return load_registry(spark, f"{directory.rstrip('/')}/qa_registry.parquet")


def _runs(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.parquet(f"{directory.rstrip('/')}/cohort_runs.parquet")


def _store(spark: SparkSession, directory: str) -> SnapshotStore:
    return SnapshotStore.parquet(spark, directory)


# ------------------------------------------------------------ control data

def read_registry(spark: SparkSession, directory: str) -> DataFrame:
    """The registry, read by header name with optional columns filled."""
    return _registry(spark, directory)


def read_run_history(spark: SparkSession, directory: str) -> DataFrame:
    """Runs of every database the registry names."""
    return _inputs(spark, directory).history.runs


def normalize_profile(spark: SparkSession, directory: str) -> DataFrame:
    """Canonical profile of every registry row."""
    return R.normalize_profile(_registry(spark, directory))


def pending_datasets(spark: SparkSession, directory: str) -> DataFrame:
    """Registry rows whose QA is not done."""
    return R.pending_datasets(_registry(spark, directory))


def latest_runs(spark: SparkSession, directory: str) -> DataFrame:
    """Newest and second-newest run of every database."""
    return R.latest_runs(_runs(spark, directory))


def gate_datasets(spark: SparkSession, directory: str) -> DataFrame:
    """Gate decision and releases of every pending dataset."""
    inputs = _inputs(spark, directory)
    return R.gate_datasets(R.pending_datasets(inputs.registry), inputs.history.runs, inputs.history.errors)


def parse_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Table names of every run's manifest."""
    return R.parse_manifest(_runs(spark, directory))


def table_suffix(spark: SparkSession, directory: str) -> DataFrame:
    """Suffix of every manifest table name."""
    return R.table_suffixes(_runs(spark, directory))


def manifest_suffix(spark: SparkSession, directory: str) -> DataFrame:
    """Release suffix of every run."""
    return R.manifest_suffixes(_runs(spark, directory))


def resolve_release_pair(spark: SparkSession, directory: str) -> DataFrame:
    """Review and baseline release of every database with a QA run."""
    return R.resolve_release_pair(_runs(spark, directory))


def manifest_table_list(spark: SparkSession, directory: str) -> DataFrame:
    """Comma-joined table list of every run."""
    return R.manifest_table_lists(_runs(spark, directory))


def assign_checks(spark: SparkSession, directory: str) -> DataFrame:
    """Checks and tables of every ready dataset."""
    qa = _run(spark, directory)
    return R.assign_checks(qa.ready)


def read_snapshot(spark: SparkSession, directory: str) -> DataFrame:
    """The review snapshot of PHARMACY_EVENTS of the first ready plaid or
    krd dataset (by database, schema)."""
    qa = _run(spark, directory)
    first = (
        qa.ready.filter(F.col("profile").isin(PLAID.name, KRD.name))
        .orderBy("database", "schema")
        .select("database", "schema", "review_suffix")
        .first()
    )
    if first is None:
        raise LookupError("no ready dataset has PHARMACY_EVENTS")
    return qa.inputs.store.read_snapshot("PHARMACY_EVENTS", first["database"], first["schema"], first["review_suffix"])


# --------------------------------------------------- whole-table measures

def _event_frames(store: SnapshotStore, tables: dict[str, C.MeasureSpec]):
    for table in tables:
        frame = store.frame(table)
        if frame is not None:
            yield table, frame


def max_event_date(spark: SparkSession, directory: str) -> DataFrame:
    """Newest event date of every dated snapshot."""
    store = _store(spark, directory)
    rows = S.event_rows(store, list(S.dated_tables()))
    return C.max_event_date(S.union_all(rows)).select(
        "table_name", "database", "schema", "release", "max_date"
    )


def duplicate_groups(spark: SparkSession, directory: str) -> DataFrame:
    """Every repeated key value of every keyed snapshot."""
    store = _store(spark, directory)
    frames = []
    for table, frame in _event_frames(store, S.keyed_tables()):
        key = S.keyed_tables()[table].key_cols
        groups = C.duplicate_groups(frame, key)
        frames.append(groups.select(
            "table_name", "database", "schema", "release", *C.named_key(key), F.col("dup_count").cast("bigint")
        ))
    return S.union_all(frames)


def duplicate_rate(spark: SparkSession, directory: str) -> DataFrame:
    """Share of rows with a repeated key, every keyed snapshot."""
    store = _store(spark, directory)
    frames = [
        C.duplicate_rate(frame, S.keyed_tables()[table].key_cols)
        for table, frame in _event_frames(store, S.keyed_tables())
    ]
    return S.union_all(frames).select(
        "table_name", "database", "schema", "release", "duplicate_rows", "total_rows", "duplicate_percentage"
    )


def patient_volume(spark: SparkSession, directory: str) -> DataFrame:
    """Rows and distinct patient ids of every id-keyed snapshot."""
    rows = S.patient_measure_rows(_store(spark, directory), _registry(spark, directory), tokens=False)
    return C.volume(rows)


def token_volume(spark: SparkSession, directory: str) -> DataFrame:
    """Rows and distinct token tuples of every token-keyed snapshot."""
    rows = S.patient_measure_rows(_store(spark, directory), _registry(spark, directory), tokens=True)
    return C.volume(rows)


def row_volume(spark: SparkSession, directory: str) -> DataFrame:
    """Rows of every snapshot of the tables without patients."""
    return C.volume(S.reference_rows(_store(spark, directory)))


def approx_patient_volume(spark: SparkSession, directory: str) -> DataFrame:
    """Exact rows and sketched distinct patients of every patient-keyed snapshot."""
    store, registry = _store(spark, directory), _registry(spark, directory)
    rows = S.union_all([
        S.patient_measure_rows(store, registry, tokens=False),
        S.patient_measure_rows(store, registry, tokens=True),
    ])
    return C.approx_volume(rows)


def snapshot_metrics(spark: SparkSession, directory: str) -> DataFrame:
    """Every measure of every snapshot, one aggregation over all sources."""
    rows, split = S.all_measure_rows(_store(spark, directory), _registry(spark, directory))
    return C.fused_metrics(rows, merge=split)


# ----------------------------------------------------------- run results

def freshness_report(spark: SparkSession, directory: str) -> DataFrame:
    """Labelled newest dates of the review and baseline release of each dated table of every ready dataset."""
    return _run(spark, directory).only("qa_date_range").freshness_report


def duplicate_report(spark: SparkSession, directory: str) -> DataFrame:
    """One wide row per ready dataset: repeated-key counts and rates of its review release, per table prefix."""
    return _run(spark, directory).only("qa_duplicate").duplicate_report


def release_deltas(spark: SparkSession, directory: str) -> DataFrame:
    """Row and patient change from baseline to review release for every volume-checked table of every ready dataset."""
    return _run(spark, directory).only("qa_rowcount").release_deltas


def plaid_freshness(spark: SparkSession, directory: str) -> DataFrame:
    """Newest service and fill dates, review and baseline, of plaid datasets."""
    return _run(spark, directory).suite(PLAID.name, "qa_date_range")


def plaid_duplicates(spark: SparkSession, directory: str) -> DataFrame:
    """Repeated-key counts and rates of the review release of plaid event tables."""
    return _run(spark, directory).suite(PLAID.name, "qa_duplicate")


def plaid_volume(spark: SparkSession, directory: str) -> DataFrame:
    """Row and patient counts with release-over-release change for the seven plaid tables."""
    return _run(spark, directory).suite(PLAID.name, "qa_rowcount")


def krd_freshness(spark: SparkSession, directory: str) -> DataFrame:
    """Newest inpatient, outpatient and fill dates, review and baseline, of krd datasets."""
    return _run(spark, directory).suite(KRD.name, "qa_date_range")


def krd_duplicates(spark: SparkSession, directory: str) -> DataFrame:
    """Repeated-key counts and rates of the review release of krd event tables."""
    return _run(spark, directory).suite(KRD.name, "qa_duplicate")


def krd_volume(spark: SparkSession, directory: str) -> DataFrame:
    """Row and patient counts with release-over-release change for the eight krd tables."""
    return _run(spark, directory).suite(KRD.name, "qa_rowcount")


def ht_freshness(spark: SparkSession, directory: str) -> DataFrame:
    """Newest service-line and fill dates, review and baseline, of ht datasets."""
    return _run(spark, directory).suite(HT.name, "qa_date_range")


def ht_duplicates(spark: SparkSession, directory: str) -> DataFrame:
    """Repeated-key counts and rates of the review release of ht pharmacy and header tables."""
    return _run(spark, directory).suite(HT.name, "qa_duplicate")


def ht_volume(spark: SparkSession, directory: str) -> DataFrame:
    """Row and token-patient counts with release-over-release change for the ht tables."""
    return _run(spark, directory).suite(HT.name, "qa_rowcount")


def freshness_buckets(spark: SparkSession, directory: str) -> DataFrame:
    """Review and baseline newest days paired by date bucket per ready dataset."""
    return _run(spark, directory).only("qa_date_range").freshness_buckets


def stale_alerts(spark: SparkSession, directory: str) -> DataFrame:
    """Alerts for dated tables whose newest day did not move between baseline and review."""
    return _run(spark, directory).only("qa_date_range").stale_alerts


def date_regression_check(spark: SparkSession, directory: str) -> DataFrame:
    """Dated tables whose newest day moved backwards from baseline to review."""
    return _run(spark, directory).only("qa_date_range").date_regressions


def duplicate_metrics(spark: SparkSession, directory: str) -> DataFrame:
    """Every duplicate percentage in the detail rows, with the table it measures."""
    return _run(spark, directory).only("qa_duplicate").duplicate_metrics


def duplicate_alerts(spark: SparkSession, directory: str) -> DataFrame:
    """Alerts for tables whose review release has repeated keys above the threshold (0)."""
    return _run(spark, directory).only("qa_duplicate").duplicate_alerts


def row_delta_alerts(spark: SparkSession, directory: str) -> DataFrame:
    """Alerts for tables whose row count drifted more than the threshold (2%)."""
    return _run(spark, directory).only("qa_rowcount").row_delta_alerts


def patient_delta_alerts(spark: SparkSession, directory: str) -> DataFrame:
    """Alerts for tables whose distinct-patient count drifted more than the threshold (2%)."""
    return _run(spark, directory).only("qa_rowcount").patient_delta_alerts


def qa_error_alerts(spark: SparkSession, directory: str) -> DataFrame:
    """One alert for every dataset whose checks failed, for its owner."""
    return _run(spark, directory).error_alerts


def sql_file_checks(spark: SparkSession, directory: str) -> DataFrame:
    """Results of the check queries kept as files, one for each ready dataset, with drift alerts."""
    return _run(spark, directory, check_queries=read_check_queries()).file_results


def alert_table_name(spark: SparkSession, directory: str) -> DataFrame:
    """The table each detail row speaks of, as written and for display."""
    return A.alert_table_name(_run(spark, directory).detail_report)


def all_alerts(spark: SparkSession, directory: str) -> DataFrame:
    """Every stale, duplicate, row-drift and patient-drift alert of the run."""
    return _run(spark, directory).alerts


def detail_report(spark: SparkSession, directory: str) -> DataFrame:
    """Every check result and error of the run with its provenance."""
    return _run(spark, directory).detail_report


def check_errors(spark: SparkSession, directory: str) -> DataFrame:
    """Missing snapshots, missing required columns and missing checks, one error row each."""
    return _run(spark, directory).check_errors


def run_summary(spark: SparkSession, directory: str) -> DataFrame:
    """One outcome row per pending dataset, with the tables and row totals compared."""
    return _run(spark, directory).summary


def update_registry(spark: SparkSession, directory: str) -> DataFrame:
    """The registry with the run's outcomes applied to its statuses."""
    return _run(spark, directory).registry_update


def owner_digest(spark: SparkSession, directory: str) -> DataFrame:
    """Owner records; the paths are those a delivered run writes to."""
    return deliver_run(_inputs(spark, directory), scratch_root(spark, "reports"), checked_at(spark)).digest


# ---------------------------------------------------------- deliveries

def write_details(spark: SparkSession, directory: str) -> DataFrame:
    """Write the detail rows, one folder per checked dataset; returns them read back."""
    return deliver_run(_inputs(spark, directory), scratch_root(spark, "reports"), checked_at(spark)).details


def write_alerts(spark: SparkSession, directory: str) -> DataFrame:
    """Write the run's alerts under a per-run folder, one per dataset with alerts; returns them read back."""
    return deliver_run(_inputs(spark, directory), scratch_root(spark, "reports"), checked_at(spark)).alerts


def write_summary(spark: SparkSession, directory: str) -> DataFrame:
    """Write the run summary as one file per run; returns it read back."""
    return deliver_run(_inputs(spark, directory), scratch_root(spark, "reports"), checked_at(spark)).summary


def write_registry(spark: SparkSession, directory: str) -> DataFrame:
    """Write the updated registry as a new version, last; returns it read back."""
    return deliver_run(_inputs(spark, directory), scratch_root(spark, "reports"), checked_at(spark)).registry


def run_qa(spark: SparkSession, directory: str) -> DataFrame:
    """The whole run; returns the summary as written."""
    return deliver_run(_inputs(spark, directory), scratch_root(spark, "reports"), checked_at(spark)).summary


def qa_forced_recheck(spark: SparkSession, directory: str) -> DataFrame:
    """The whole run over every registry dataset, QA done or not."""
    return deliver_run(
        _inputs(spark, directory), scratch_root(spark, "reports"), checked_at(spark), force=True
    ).summary


def qa_release_rerun(spark: SparkSession, directory: str) -> DataFrame:
    """A complete run, then a second run resuming from the registry it saved."""
    root = scratch_root(spark, "reports")
    inputs = _inputs(spark, directory)
    deliver_run(inputs, root, checked_at(spark))
    return deliver_run(resume_inputs(spark, inputs, root), root, checked_at(spark)).summary


def release_drift_trend(spark: SparkSession, directory: str) -> DataFrame:
    """Peak and count of drift over each dataset table's release history."""
    return backfill_trend(ReleaseBackfill(_inputs(spark, directory)).deltas())


def manifest_coverage(spark: SparkSession, directory: str) -> DataFrame:
    """Whether each profile table a run's manifest names has rows, per schema."""
    inputs = _inputs(spark, directory)
    return coverage.manifest_coverage(inputs.registry, inputs.history.runs, inputs.store)


def release_history_backfill(spark: SparkSession, directory: str) -> DataFrame:
    """Drift of every consecutive release pair of every dataset."""
    return ReleaseBackfill(_inputs(spark, directory)).deltas()


def release_row_changes(spark: SparkSession, directory: str) -> DataFrame:
    """Every claim added, withdrawn or changed between the baseline and the review release."""
    return compare.release_row_changes(_run(spark, directory))


def column_fill_drift(spark: SparkSession, directory: str) -> DataFrame:
    """Columns that lost or gained values between the baseline and the review release."""
    return compare.column_fill_drift(_run(spark, directory))


def event_month_runout(spark: SparkSession, directory: str) -> DataFrame:
    """Rows of each event month from release to release."""
    return compare.event_month_runout(_inputs(spark, directory))


def unlinked_patients(spark: SparkSession, directory: str) -> DataFrame:
    """Claims whose patient is absent from the patient tables of the same release."""
    return compare.unlinked_patients(_store(spark, directory))


def owner_outbox(spark: SparkSession, directory: str) -> DataFrame:
    """A run's messages to the dataset owners, as saved in the outbox."""
    run = deliver_run(_inputs(spark, directory), scratch_root(spark, "reports"), checked_at(spark))
    return deliver_messages(run)


# A profile declared by a caller for a newer claims layout: service lines
# keyed by encounter line and claims keyed by claim id alone, with the
# freshness bucket and alert table named explicitly.
CLAIMS_V2 = Profile(
    "claims_v2",
    (
        TableSpec(
            "MEDICAL_SERVICE_LINES",
            patient_cols=TOKENS,
            duplicate_key=("encounter_key", "line_number"),
            duplicate_prefix="service_lines",
            date_cols=("date_of_service", "service_from", "service_to"),
            date_label="NEWEST DATE_OF_SERVICE",
            bucket="SERVICE LINE DATE",
            alert_table="MEDICAL_SERVICE_LINES",
        ),
        TableSpec(
            "PHARMACY",
            patient_cols=TOKENS,
            duplicate_key=("claim_id",),
            duplicate_prefix="claims",
            date_cols=("fill_date",),
            date_label="NEWEST CLAIM FILL_DATE",
            bucket="RX FILL DATE",
            alert_table="PHARMACY",
        ),
        TableSpec("PATIENT_ENROLLMENT", patient_cols=TOKENS),
        TableSpec("PLANS"),
    ),
    aliases=(HT.name, *HT.aliases),
)


def claims_outside_coverage(spark: SparkSession, directory: str) -> DataFrame:
    """Claims of the releases under review on days when their patient had no coverage."""
    return coverage_gaps.claims_outside_coverage(_run(spark, directory))


def unusual_drift(spark: SparkSession, directory: str) -> DataFrame:
    """Drift of every release pair, and whether it breaks with the dataset's steady growth."""
    backfill = ReleaseBackfill(_inputs(spark, directory))
    return trends.unusual_drift(backfill.deltas(), release_calendar(backfill.inputs.history.runs))


def expected_final_claims(spark: SparkSession, directory: str) -> DataFrame:
    """Claims that each event month will have once late ones are in."""
    inputs = _inputs(spark, directory)
    return trends.expected_final_claims(compare.event_month_runout(inputs), release_calendar(inputs.history.runs))


def patient_turnover(spark: SparkSession, directory: str) -> DataFrame:
    """Patients kept, gained and lost between any two releases, from saved summaries."""
    inputs, path = _inputs(spark, directory), scratch_root(spark, "patients")
    turnover.patient_summaries(inputs.store, inputs.registry).write.parquet(path)
    return turnover.patient_turnover(spark.read.parquet(path), release_calendar(inputs.history.runs))


def drift_causes(spark: SparkSession, directory: str) -> DataFrame:
    """The values that explain the row drift of every table with a drift alert."""
    return causes.drift_causes(_run(spark, directory))


def value_shift(spark: SparkSession, directory: str) -> DataFrame:
    """Medians of amounts, quantities and delays in both releases, and how far their distributions are apart."""
    return causes.value_shift(_run(spark, directory))


def claim_history(spark: SparkSession, directory: str) -> DataFrame:
    """The history of PHARMACY_EVENTS: each claim version once, with the releases that hold it."""
    rows = _store(spark, directory).frame("PHARMACY_EVENTS")
    places = history.release_places(rows, release_calendar(_runs(spark, directory)))
    return history.claim_history(rows, places).drop("first_place", "last_place")


def alert_history(spark: SparkSession, directory: str) -> DataFrame:
    """Alerts of every release that are new, still open or gone."""
    inputs = _inputs(spark, directory)
    return alerts_over_time.alert_history(alerts_over_time.pair_alerts(inputs), alerts_over_time.numbered_pairs(inputs))


def likely_keys(spark: SparkSession, directory: str) -> DataFrame:
    """Column sets that could serve as the duplicate key of each table."""
    return keys.likely_keys(_run(spark, directory))


def custom_profile_checks(spark: SparkSession, directory: str) -> DataFrame:
    """Checks and alerts for datasets of a caller-declared profile: their
    detail rows, with their alerts joined on as ``alerts``. The profile takes
    the place of the shipped one for token-keyed deliveries."""
    profiles = {p.name: p for p in (PLAID, KRD, CLAIMS_V2)}
    qa = _run(spark, directory, profiles=profiles)
    custom = qa.ready.filter(F.col("profile") == F.lit(CLAIMS_V2.name)).select("database", "schema")
    details = qa.detail_report.join(custom, ["database", "schema"], "left_semi")
    alerts = qa.alerts.groupBy("database", "schema").agg(
        F.sort_array(F.collect_list("alert_type")).alias("alerts")
    )
    return details.join(alerts, ["database", "schema"], "left")


# -------------------------------------------------------------- streams

def run_history_stream_gate(spark: SparkSession, directory: str) -> DataFrame:
    """Gate decisions after streaming the whole run history."""
    registry = _registry(spark, directory)
    schema = _runs(spark, directory).schema
    runs = read_stream(spark, stream_location(directory, "cohort_runs"), schema)
    return SG.gate_until_caught_up(spark, registry, runs, scratch_root(spark, "stream-gate"))


def snapshot_stream_volume(spark: SparkSession, directory: str) -> DataFrame:
    """Row and patient counts after streaming every snapshot table."""
    return SS.volume_until_caught_up(
        spark, directory, _registry(spark, directory), scratch_root(spark, "stream-volume")
    )


def snapshot_stream_freshness(spark: SparkSession, directory: str) -> DataFrame:
    """Newest dates after streaming every dated snapshot table."""
    return SS.freshness_until_caught_up(
        spark, directory, _registry(spark, directory), scratch_root(spark, "stream-freshness")
    )
