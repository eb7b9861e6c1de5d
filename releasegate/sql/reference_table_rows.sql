-- Row count of every snapshot of the tables without patients.
SELECT table_name, database, schema, release, CAST(count(*) AS BIGINT) AS row_count,
       CAST(NULL AS BIGINT) AS patient_count
FROM reference_records GROUP BY table_name, database, schema, release
