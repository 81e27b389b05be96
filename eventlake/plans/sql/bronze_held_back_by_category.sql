-- Per category: bronze rows, rows without time, rows in windows still open, and the rest.
WITH b AS (
    SELECT category, event_time,
           to_timestamp(floor(epoch_us(event_time) / 300000000.0) * 300) + INTERVAL 5 MINUTE AS window_end
    FROM bronze_events
), w AS (
    SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 10 MINUTE AS watermark FROM bronze_events
)
SELECT category,
       count(*) AS bronze_rows,
       count(*) FILTER (WHERE event_time IS NULL) AS null_time_rows,
       count(*) FILTER (WHERE event_time IS NOT NULL AND window_end > (SELECT watermark FROM w)) AS open_window_rows,
       count(*) FILTER (WHERE event_time IS NOT NULL AND window_end <= (SELECT watermark FROM w)) AS gold_events
FROM b
GROUP BY category
