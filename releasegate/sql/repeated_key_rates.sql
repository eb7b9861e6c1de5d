-- Rows whose key repeats (every member counted), total rows and their
-- percentage, per keyed snapshot. NULL key parts group together.
-- Percentages are rounded half away from zero in integers.
WITH keyed AS (
    SELECT 'PHARMACY_EVENTS' AS table_name, database, schema, release, count(*) AS n
    FROM pharmacy_events GROUP BY database, schema, release, pharmacy_event_id, patient_id
    UNION ALL
    SELECT 'MEDICAL_EVENTS', database, schema, release, count(*)
    FROM medical_events GROUP BY database, schema, release, medical_event_id, patient_id
    UNION ALL
    SELECT 'INPATIENT_EVENTS', database, schema, release, count(*)
    FROM inpatient_events GROUP BY database, schema, release, utilization_id, patient_id
    UNION ALL
    SELECT 'NON_INPATIENT_EVENTS', database, schema, release, count(*)
    FROM non_inpatient_events GROUP BY database, schema, release, utilization_id, patient_id
    UNION ALL
    SELECT 'PHARMACY', database, schema, release, count(*)
    FROM pharmacy_claims GROUP BY database, schema, release, claim_id, patient_token_1, patient_token_2
    UNION ALL
    SELECT 'MEDICAL_HEADERS', database, schema, release, count(*)
    FROM medical_headers GROUP BY database, schema, release, encounter_key, patient_token_1, patient_token_2
),
per AS (
    SELECT table_name, database, schema, release,
           CAST(coalesce(sum(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS duplicate_rows,
           CAST(sum(n) AS BIGINT) AS total_rows
    FROM keyed GROUP BY table_name, database, schema, release
)
SELECT table_name, database, schema, release, duplicate_rows, total_rows,
       CAST((duplicate_rows * 20000 + total_rows) // nullif(2 * total_rows, 0) AS DOUBLE) / 100.0
           AS duplicate_percentage
FROM per
