-- The first 20 silver rows by window start, category, count and mean price, nulls first.
SELECT *
FROM silver_windows
ORDER BY "window"."start" ASC NULLS FIRST, category ASC NULLS FIRST,
         event_count ASC NULLS FIRST, avg_price ASC NULLS FIRST
LIMIT 20
