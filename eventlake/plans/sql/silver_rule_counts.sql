-- The four silver rules: rows present, category and window set, counts not negative.
SELECT 'row_count_at_least_1' AS rule, count(*) AS observed, count(*) >= 1 AS success FROM silver_windows
UNION ALL
SELECT 'category_not_null', count(*) FILTER (WHERE category IS NULL),
       count(*) FILTER (WHERE category IS NULL) = 0 FROM silver_windows
UNION ALL
SELECT 'window_not_null', count(*) FILTER (WHERE "window" IS NULL),
       count(*) FILTER (WHERE "window" IS NULL) = 0 FROM silver_windows
UNION ALL
SELECT 'event_count_at_least_0', count(*) FILTER (WHERE event_count < 0),
       count(*) FILTER (WHERE event_count < 0) = 0 FROM silver_windows
