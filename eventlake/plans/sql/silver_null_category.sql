-- Silver rows whose category is null, as stored.
SELECT * FROM silver_windows WHERE category IS NULL
