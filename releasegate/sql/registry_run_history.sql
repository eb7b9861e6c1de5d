-- Runs of every database the registry names, values as logged.
SELECT database, cohort_id, status, table_info, run_start_time
FROM cohort_runs
WHERE database IN (SELECT "Database" FROM qa_registry)
