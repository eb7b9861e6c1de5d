-- Each database's newest and second-newest run: start time descending with
-- NULL times last, then run number descending.
SELECT database, CAST(run_rank AS INTEGER) AS run_rank, cohort_id, status, table_info, run_start_time
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY database
        ORDER BY run_start_time DESC NULLS LAST, cohort_id DESC, status ASC NULLS LAST,
                 table_info ASC NULLS LAST) AS run_rank
    FROM cohort_runs
)
WHERE run_rank <= 2
