-- Each category spelling, its canonical name (edge spaces and U+00A0 removed, lower case), rows and share.
WITH counted AS (
    SELECT category, lower(regexp_replace(category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS canonical_category,
           count(*) AS rows
    FROM bronze_events GROUP BY category
)
SELECT category, canonical_category, rows,
       rows / sum(rows) OVER (PARTITION BY canonical_category) AS share
FROM counted
