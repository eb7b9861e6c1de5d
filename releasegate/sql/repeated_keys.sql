-- Every key value held by more than one row of a keyed snapshot.
SELECT 'PHARMACY_EVENTS' AS table_name, database, schema, release, pharmacy_event_id AS event_id,
       patient_id, CAST(NULL AS VARCHAR) AS patient_token_1, CAST(NULL AS VARCHAR) AS patient_token_2,
       CAST(count(*) AS BIGINT) AS dup_count
FROM pharmacy_events GROUP BY database, schema, release, pharmacy_event_id, patient_id HAVING count(*) > 1
UNION ALL
SELECT 'MEDICAL_EVENTS', database, schema, release, medical_event_id, patient_id, NULL, NULL, count(*)
FROM medical_events GROUP BY database, schema, release, medical_event_id, patient_id HAVING count(*) > 1
UNION ALL
SELECT 'INPATIENT_EVENTS', database, schema, release, utilization_id, patient_id, NULL, NULL, count(*)
FROM inpatient_events GROUP BY database, schema, release, utilization_id, patient_id HAVING count(*) > 1
UNION ALL
SELECT 'NON_INPATIENT_EVENTS', database, schema, release, utilization_id, patient_id, NULL, NULL, count(*)
FROM non_inpatient_events GROUP BY database, schema, release, utilization_id, patient_id HAVING count(*) > 1
UNION ALL
SELECT 'PHARMACY', database, schema, release, claim_id, NULL, patient_token_1, patient_token_2, count(*)
FROM pharmacy_claims GROUP BY database, schema, release, claim_id, patient_token_1, patient_token_2
HAVING count(*) > 1
UNION ALL
SELECT 'MEDICAL_HEADERS', database, schema, release, encounter_key, NULL, patient_token_1, patient_token_2,
       count(*)
FROM medical_headers GROUP BY database, schema, release, encounter_key, patient_token_1, patient_token_2
HAVING count(*) > 1
