-- Distinct bronze rows per UTC day and category, and per day; a purchase needs no user.
SELECT day,
       category,
       grouping(category) = 1 AS all_categories,
       count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (WHERE event_type = 'purchase' AND NOT isnan(price)), 0.0) AS revenue
FROM (SELECT DISTINCT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM bronze_events)
GROUP BY GROUPING SETS ((day, category), (day))
