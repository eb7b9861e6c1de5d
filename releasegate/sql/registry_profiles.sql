-- Canonical profile of every registry row: label stripped of surrounding
-- white space and lower-cased, aliases folded, blank as NULL.
SELECT "Database" AS database, "Schema" AS schema, coalesce("Fabric", '') AS fabric,
       CASE
           WHEN p = '' THEN NULL
           WHEN p IN ('houndstooth', 'ht', 'encounters', 'encounters+') THEN 'ht'
           ELSE p
       END AS profile
FROM (
    SELECT *, lower(regexp_replace(coalesce("Fabric", ''), '^\s+|\s+$', '', 'g')) AS p
    FROM qa_registry
)
