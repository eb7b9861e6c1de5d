"""DuckDB statements that state, independently of Spark, what some jobs
return; tests compare the jobs with them. Each file is named for what it
computes and reads the input tables under their own names."""

from __future__ import annotations

from importlib import resources

# Job name -> statement file.
STATEMENTS = {
    "max_event_date": "newest_event_dates.sql",
    "duplicate_rate": "repeated_key_rates.sql",
    "duplicate_groups": "repeated_keys.sql",
    "row_volume": "reference_table_rows.sql",
    "normalize_profile": "registry_profiles.sql",
    "patient_volume": "patient_id_volumes.sql",
    "token_volume": "token_volumes.sql",
    "pending_datasets": "pending_registry_rows.sql",
    "latest_runs": "newest_two_runs.sql",
    "read_registry": "registry_rows.sql",
    "read_run_history": "registry_run_history.sql",
}


def statement(file_name: str) -> str:
    return resources.files(__package__).joinpath(file_name).read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    """Job name -> DuckDB statement text."""
    return {job: statement(f) for job, f in STATEMENTS.items()}
