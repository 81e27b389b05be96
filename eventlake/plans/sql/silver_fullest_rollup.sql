-- One row per (window, category): the stored rollup with the most events, and how many rows it stands for.
SELECT "window", category, event_count, avg_price, copies
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY "window", category
                              ORDER BY event_count DESC NULLS LAST, avg_price DESC NULLS LAST) AS rank_in_key,
           count(*) OVER (PARTITION BY "window", category) AS copies
    FROM silver_windows
)
WHERE rank_in_key = 1
