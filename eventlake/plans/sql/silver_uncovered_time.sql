-- A gap ends where a window starts after all earlier ones have ended.
SELECT reach AS gap_start, start AS gap_end
FROM (SELECT start, max("end") OVER (ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM (SELECT "window"['start'] AS start, "window"['end'] AS "end" FROM silver_windows)
      WHERE start < "end")
WHERE reach < start
