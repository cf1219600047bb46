WITH runs AS (
    SELECT unnest(generate_series(
        TIMESTAMP '2022-03-30 08:00:00',
        greatest(max(landed_at), TIMESTAMP '2022-03-30 08:00:00') + INTERVAL 12 HOUR,
        INTERVAL 12 HOUR
    )) AS run_at
    FROM dump_drops
), assigned AS (
    SELECT drop_id, min(run_at) AS run_at
    FROM dump_drops JOIN runs ON run_at >= landed_at
    GROUP BY drop_id
), loaded AS (
    SELECT run_at, count(DISTINCT drop_id) AS drop_count, count(record_id) AS record_count,
           count(*) FILTER (is_book) AS book_count
    FROM assigned LEFT JOIN ${dated_records} USING (drop_id)
    GROUP BY run_at
)
SELECT *, CAST(sum(book_count) OVER (ORDER BY run_at) AS BIGINT) AS table_rows FROM loaded
