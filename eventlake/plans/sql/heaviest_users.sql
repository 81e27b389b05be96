-- The ten users with the most bronze events, their share of all rows, sessions and products.
SELECT user_id,
       count(*) AS events,
       count(*) / (SELECT count(*) FROM bronze_events) AS share,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT product_id) AS products
FROM bronze_events
GROUP BY user_id
ORDER BY events DESC, user_id ASC NULLS FIRST
LIMIT 10
