-- Gold totals, or no rows when any of the four silver rules fails.
SELECT category, CAST(sum(event_count) AS BIGINT) AS total_events
FROM silver_windows
WHERE (SELECT count(*) >= 1
              AND count(*) FILTER (WHERE category IS NULL) = 0
              AND count(*) FILTER (WHERE "window" IS NULL) = 0
              AND count(*) FILTER (WHERE event_count < 0) = 0
       FROM silver_windows)
GROUP BY category
