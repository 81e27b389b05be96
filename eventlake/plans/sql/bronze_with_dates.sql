-- Every row of bronze with the UTC date of its event time.
SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM bronze_events
