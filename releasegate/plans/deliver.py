"""Running QA end to end: compute, write the reports, save the registry.

Order matters for restarts: details, alerts and summary are written first
and the new registry version last, so a run that stops early leaves the
registry as it was and the next run checks the same datasets again; their
detail folders are then replaced, not appended to.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasegate.plans.profiles import Profile
from releasegate.plans.reports import owner_messages
from releasegate.plans.run import QaInputs, ReleaseQa
from releasegate.sources.sinks import (
    alerts_location,
    latest_registry_version,
    read_saved_registry,
    write_alerts,
    write_details,
    write_digest,
    write_outbox,
    write_registry,
    write_summary,
)

STAGES = ("details", "alerts", "summary", "digest", "registry")


class RunStopped(RuntimeError):
    """Raised when a run is told to stop after a stage (used to rehearse an
    interrupted run)."""


@dataclass
class RunOutputs:
    """What one delivered run wrote, each read back from its files."""

    run_id: str
    root: str
    summary: DataFrame
    details: DataFrame
    alerts: DataFrame
    digest: DataFrame
    registry: DataFrame
    registry_path: str
    qa: ReleaseQa


def new_run_id() -> str:
    """Unique and ordered by start time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def report_paths(root: str) -> dict[str, str]:
    base = root.rstrip("/")
    return {name: f"{base}/{name}" for name in (*STAGES, "outbox")}


def run_qa(
    inputs: QaInputs,
    root: str,
    checked_at: dt.datetime | None = None,
    force: bool = False,
    profiles: dict[str, Profile] | None = None,
    default_profile: str | None = None,
    duplicate_threshold: float = 0,
    drift_threshold: float = 2,
    check_queries: dict[str, str] | None = None,
    stop_after: str | None = None,
) -> RunOutputs:
    """The whole run: gate, check, write details, alerts, summary and owner
    digest, and save the new registry version, in that order. See
    :class:`~releasegate.plans.run.ReleaseQa` for the parameters.

    ``stop_after`` (one of :data:`STAGES`) stops the run right after that
    stage by raising :class:`RunStopped`.
    """
    qa = ReleaseQa(inputs, checked_at, force, profiles, default_profile, duplicate_threshold, drift_threshold, check_queries)
    run_id = new_run_id()
    paths = report_paths(root)

    def stage(name: str) -> None:
        if stop_after == name:
            raise RunStopped(f"stopped after {name}")

    details = write_details(qa.detail_report, paths["details"])
    stage("details")
    alerts = write_alerts(qa.alerts, paths["alerts"], run_id)
    stage("alerts")
    summary = write_summary(qa.summary, paths["summary"], run_id)
    stage("summary")
    digest = write_digest(qa.owner_digest(paths["details"], alerts_location(paths["alerts"], run_id)), paths["digest"], run_id)
    stage("digest")
    registry, registry_path = write_registry(qa.registry_update, paths["registry"], run_id)
    stage("registry")
    return RunOutputs(run_id, root, summary, details, alerts, digest, registry, registry_path, qa)


def outcome_counts(run: RunOutputs) -> DataFrame:
    """One row for every dataset of a delivered run: its status, and how many detail
    rows, errors among them and alerts were written for it."""
    dataset = ["database", "schema"]
    details = run.details.groupBy(*dataset).agg(F.count("*").alias("detail_count"), F.count("error").alias("error_count"))
    alerts = run.alerts.groupBy(*dataset).agg(F.count("*").alias("alert_count"))
    found = run.summary.select(*dataset, "status").join(details, dataset, "left").join(alerts, dataset, "left")
    return found.na.fill(0, ["detail_count", "error_count", "alert_count"])


def deliver_messages(run: RunOutputs) -> DataFrame:
    """Put a delivered run's messages to the dataset owners into the outbox,
    from which a mailer can send them; return them read back. Doing it again
    replaces this run's messages and touches no others."""
    alerts = run.qa.alerts.unionByName(run.qa.error_alerts, allowMissingColumns=True)
    messages = owner_messages(run.digest, run.qa.detail_report, alerts)
    return write_outbox(messages, report_paths(run.root)["outbox"], run.run_id)


def resume_inputs(spark: SparkSession, inputs: QaInputs, root: str) -> QaInputs:
    """The inputs of the next run: the newest registry version saved under
    ``root``, or the original registry when none was saved."""
    saved = latest_registry_version(spark, report_paths(root)["registry"])
    if saved is None:
        return inputs
    registry = read_saved_registry(spark, saved)
    return QaInputs(registry, inputs.history, inputs.store)
