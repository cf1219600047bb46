WITH firsts AS (
    SELECT record_key, min(drop_id) AS first_drop FROM dump_records GROUP BY record_key
), counted AS (
    SELECT drop_id, count(*) AS record_count, count(*) FILTER (is_book) AS book_count,
           count(*) FILTER (first_drop < drop_id) AS resent_count
    FROM ${dated_records} LEFT JOIN firsts USING (record_key)
    GROUP BY drop_id
), judged AS (
    SELECT *,
           CASE WHEN 2 * resent_count > record_count THEN 'resent'
                WHEN 2 * book_count * sum(record_count) OVER earlier
                     < record_count * sum(book_count) OVER earlier THEN 'few_books'
                ELSE 'loaded' END AS verdict
    FROM counted
    WINDOW earlier AS (ORDER BY drop_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN verdict = 'loaded' THEN book_count ELSE 0 END AS loaded_count FROM judged
