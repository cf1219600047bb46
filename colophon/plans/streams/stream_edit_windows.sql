WITH edits AS (
    SELECT drop_id,
           time_bucket(INTERVAL 12 HOUR, last_modified, TIMESTAMP '2000-01-01 08:00:00')
               AS window_start
    FROM dump_records
    WHERE last_modified IS NOT NULL
)
SELECT window_start, count(*) AS record_count,
       count(*) FILTER (landed_at > window_start + INTERVAL 24 HOUR) AS late_count
FROM edits LEFT JOIN dump_drops USING (drop_id)
GROUP BY window_start
