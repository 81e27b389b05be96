-- Gold: total events per category over every silver row.
SELECT category, CAST(sum(event_count) AS BIGINT) AS total_events
FROM silver_windows
GROUP BY category
