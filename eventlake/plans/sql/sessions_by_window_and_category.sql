-- Per 5-minute window and category: sessions with an event there, and those that viewed, carted, bought.
SELECT {'start': ws, 'end': ws + INTERVAL 5 MINUTE} AS "window",
       category,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (WHERE event_type = 'view') AS viewing_sessions,
       count(DISTINCT session_id) FILTER (WHERE event_type = 'cart') AS carting_sessions,
       count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS buying_sessions
FROM (SELECT *, to_timestamp(floor(epoch_us(event_time) / 300000000.0) * 300) AS ws
      FROM bronze_events WHERE event_time IS NOT NULL AND session_id IS NOT NULL)
GROUP BY ws, category
