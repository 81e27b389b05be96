-- Per topic partition: records, repeats of an earlier record's key and value, and the longest delay.
WITH r AS (
    SELECT partition, "offset", "timestamp", key, value,
           row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", partition, "offset") AS arrival,
           min("timestamp") OVER (PARTITION BY key, value) AS first_ts
    FROM click_messages
)
SELECT partition,
       count(*) AS records,
       count(*) FILTER (WHERE value IS NOT NULL AND arrival > 1) AS repeated_records,
       max(epoch_ms("timestamp") - epoch_ms(first_ts)) FILTER (WHERE value IS NOT NULL AND arrival > 1) AS max_repeat_delay_ms
FROM r
GROUP BY partition
