-- The windows whose end the 10-minute watermark reached, after one delivery of bronze.
SELECT {'start': ws, 'end': ws + INTERVAL 5 MINUTE} AS "window",
       category,
       count(*) AS event_count,
       avg(price) AS avg_price
FROM (SELECT *, to_timestamp(floor(epoch_us(event_time) / 300000000.0) * 300) AS ws
      FROM bronze_events WHERE event_time IS NOT NULL)
WHERE ws + INTERVAL 5 MINUTE <= (SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 10 MINUTE FROM bronze_events)
GROUP BY ws, category
