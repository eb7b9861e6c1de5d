-- Newest event date of every dated snapshot: per row the first present date
-- column (coalesce, not greatest), then the maximum per snapshot.
SELECT 'PHARMACY_EVENTS' AS table_name, database, schema, release, max(fill_date) AS max_date
FROM pharmacy_events GROUP BY database, schema, release
UNION ALL
SELECT 'MEDICAL_EVENTS', database, schema, release, max(service_date)
FROM medical_events GROUP BY database, schema, release
UNION ALL
SELECT 'INPATIENT_EVENTS', database, schema, release,
       max(coalesce(claim_through_date, discharge_date, claim_from_date, admit_date))
FROM inpatient_events GROUP BY database, schema, release
UNION ALL
SELECT 'NON_INPATIENT_EVENTS', database, schema, release, max(service_date)
FROM non_inpatient_events GROUP BY database, schema, release
UNION ALL
SELECT 'PHARMACY', database, schema, release, max(fill_date)
FROM pharmacy_claims GROUP BY database, schema, release
UNION ALL
SELECT 'MEDICAL_SERVICE_LINES', database, schema, release,
       max(coalesce(service_to, service_from, date_of_service))
FROM medical_service_lines GROUP BY database, schema, release
