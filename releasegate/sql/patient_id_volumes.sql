-- Rows and distinct non-NULL patient ids of every snapshot keyed by one
-- patient id: the event tables, and patient-level tables of datasets whose
-- registry profile is plaid or krd.
WITH profiles AS (
    SELECT "Database" AS database, "Schema" AS schema, max(
        CASE
            WHEN p = '' THEN NULL
            WHEN p IN ('houndstooth', 'ht', 'encounters', 'encounters+') THEN 'ht'
            ELSE p
        END) AS profile
    FROM (
        SELECT *, lower(regexp_replace(coalesce("Fabric", ''), '^\s+|\s+$', '', 'g')) AS p
        FROM qa_registry
    )
    GROUP BY 1, 2
)
SELECT 'PHARMACY_EVENTS' AS table_name, database, schema, release, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS patient_count
FROM pharmacy_events GROUP BY database, schema, release
UNION ALL
SELECT 'MEDICAL_EVENTS', database, schema, release, count(*), count(DISTINCT patient_id)
FROM medical_events GROUP BY database, schema, release
UNION ALL
SELECT 'INPATIENT_EVENTS', database, schema, release, count(*), count(DISTINCT patient_id)
FROM inpatient_events GROUP BY database, schema, release
UNION ALL
SELECT 'NON_INPATIENT_EVENTS', database, schema, release, count(*), count(DISTINCT patient_id)
FROM non_inpatient_events GROUP BY database, schema, release
UNION ALL
SELECT r.table_name, r.database, r.schema, r.release, count(*), count(DISTINCT r.patient_id)
FROM patient_records r JOIN profiles p ON r.database = p.database AND r.schema = p.schema
WHERE p.profile IN ('plaid', 'krd')
GROUP BY r.table_name, r.database, r.schema, r.release
