-- Rows and distinct token tuples (NULL a value of its own) of every
-- token-keyed snapshot: the ht event tables, and patient-level tables of
-- datasets whose registry profile is ht.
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
SELECT 'PHARMACY' AS table_name, database, schema, release, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT struct_pack(a := patient_token_1, b := patient_token_2)) AS BIGINT) AS patient_count
FROM pharmacy_claims GROUP BY database, schema, release
UNION ALL
SELECT 'MEDICAL_HEADERS', database, schema, release, count(*),
       count(DISTINCT struct_pack(a := patient_token_1, b := patient_token_2))
FROM medical_headers GROUP BY database, schema, release
UNION ALL
SELECT 'MEDICAL_SERVICE_LINES', database, schema, release, count(*),
       count(DISTINCT struct_pack(a := patient_token_1, b := patient_token_2))
FROM medical_service_lines GROUP BY database, schema, release
UNION ALL
SELECT r.table_name, r.database, r.schema, r.release, count(*),
       count(DISTINCT struct_pack(a := r.patient_token_1, b := r.patient_token_2))
FROM patient_records r JOIN profiles p ON r.database = p.database AND r.schema = p.schema
WHERE p.profile = 'ht'
GROUP BY r.table_name, r.database, r.schema, r.release
