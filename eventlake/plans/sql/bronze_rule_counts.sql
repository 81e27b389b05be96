-- The four bronze rules: rows present, event time and category set, price not negative or NaN.
SELECT 'row_count_at_least_1' AS rule, count(*) AS observed, count(*) >= 1 AS success FROM bronze_events
UNION ALL
SELECT 'event_time_not_null', count(*) FILTER (WHERE event_time IS NULL),
       count(*) FILTER (WHERE event_time IS NULL) = 0 FROM bronze_events
UNION ALL
SELECT 'category_not_null', count(*) FILTER (WHERE category IS NULL),
       count(*) FILTER (WHERE category IS NULL) = 0 FROM bronze_events
UNION ALL
SELECT 'price_at_least_0', count(*) FILTER (WHERE price < 0 OR isnan(price)),
       count(*) FILTER (WHERE price < 0 OR isnan(price)) = 0 FROM bronze_events
