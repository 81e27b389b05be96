-- Row count of the topic archive, bronze and silver.
SELECT 'click_messages' AS table_name, count(*) AS row_count FROM click_messages
UNION ALL SELECT 'bronze_events', count(*) FROM bronze_events
UNION ALL SELECT 'silver_windows', count(*) FROM silver_windows
