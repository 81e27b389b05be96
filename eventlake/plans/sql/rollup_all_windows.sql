-- Every 5-minute window per category over bronze, open or closed.
SELECT {'start': ws, 'end': ws + INTERVAL 5 MINUTE} AS "window",
       category,
       count(*) AS event_count,
       avg(price) AS avg_price
FROM (SELECT *, to_timestamp(floor(epoch_us(event_time) / 300000000.0) * 300) AS ws
      FROM bronze_events WHERE event_time IS NOT NULL)
GROUP BY ws, category
