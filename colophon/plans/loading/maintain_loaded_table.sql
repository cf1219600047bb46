WITH loaded AS (
    SELECT drop_id, file_name, count(record_id) AS record_count,
           count(*) FILTER (is_book) AS book_count
    FROM dump_drops LEFT JOIN ${dated_records} USING (drop_id)
    GROUP BY drop_id, file_name
)
SELECT *, CAST((SELECT count(*) FROM stored_books) + sum(book_count) OVER () AS BIGINT) AS table_rows
FROM loaded
