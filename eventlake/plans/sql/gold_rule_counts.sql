-- The gold gate's two rules on the category totals of silver.
WITH gold AS (SELECT category, sum(event_count) AS total_events FROM silver_windows GROUP BY category)
SELECT 'row_count' AS rule, count(*) AS observed, count(*) >= 1 AS success FROM gold
UNION ALL
SELECT 'category_not_null', count(*) FILTER (WHERE category IS NULL),
       count(*) FILTER (WHERE category IS NULL) = 0 FROM gold
