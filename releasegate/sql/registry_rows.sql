-- The registry as read: optional columns blank when NULL, email stripped of
-- surrounding white space.
SELECT "Database", "Schema", coalesce("Fabric", '') AS "Fabric", coalesce("Status", '') AS "Status",
       coalesce(regexp_replace("Email", '^\s+|\s+$', '', 'g'), '') AS "Email"
FROM qa_registry
