-- Pharmacy claims with a first patient token in the review release, and their change from the baseline.
WITH counts AS (
    SELECT SUM(review) AS review, SUM(baseline) AS baseline
    FROM (
        SELECT COUNT(patient_token_1) AS review, 0 AS baseline FROM {{DB}}.{{SCHEMA}}.PHARMACY_{{REVIEW_SUFFIX}}
        UNION ALL
        SELECT 0, COUNT(patient_token_1) FROM {{DB}}.{{SCHEMA}}.PHARMACY_{{LATEST_SUFFIX}}
    )
)
SELECT
    'PHARMACY' AS TABLE_NAME,
    review AS ROW_COUNT,
    -- Whole hundredths, rounded half away from zero; NULL without baseline rows.
    SIGN(review - baseline) * ((ABS(review - baseline) * 20000 + baseline) DIV NULLIF(2 * baseline, 0)) / 100 AS ROW_DELTA_PCT
FROM counts
