-- Registry rows whose status, stripped and case-folded, is not 'qa done'.
SELECT "Database", "Schema", coalesce("Fabric", '') AS "Fabric", coalesce("Status", '') AS "Status",
       coalesce(regexp_replace("Email", '^\s+|\s+$', '', 'g'), '') AS "Email"
FROM qa_registry
WHERE coalesce(lower(regexp_replace("Status", '^\s+|\s+$', '', 'g')) = 'qa done', false) = false
