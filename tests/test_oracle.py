"""Whole-table jobs against independently written DuckDB statements."""

import pytest

from releasegate import jobs, sql
from tests.helpers import duckdb_rows, rows_of

TABLES = [
    "qa_registry", "cohort_runs", "pharmacy_events", "medical_events", "inpatient_events",
    "non_inpatient_events", "pharmacy_claims", "medical_headers", "medical_service_lines",
    "patient_records", "reference_records",
]


@pytest.mark.parametrize("job", sorted(sql.STATEMENTS))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_statement(spark, job, which, request):
    directory = request.getfixturevalue(which)
    names, expected = duckdb_rows(directory, sql.statements()[job], TABLES)
    got = rows_of(getattr(jobs, job)(spark, directory), names)
    assert got == expected
