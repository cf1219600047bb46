WITH books AS (
    SELECT record_id, drop_id,
           row(title, genres, copyright_date, [entry.key FOR entry IN languages],
               try_cast(latest_revision AS INTEGER), url, CAST(number_of_pages AS INTEGER),
               publish_country, series, publishers, isbn_10, isbn_13, author_id, publish_year)
               AS book
    FROM ${dated_records}
    WHERE is_book
), stored AS (
    SELECT row(*COLUMNS(*)) AS book FROM stored_books
), judged AS (
    SELECT drop_id,
           EXISTS (FROM stored WHERE stored.book IS NOT DISTINCT FROM books.book) AS is_stored,
           row_number() OVER (PARTITION BY book ORDER BY drop_id, record_id) = 1 AS is_first
    FROM books
)
SELECT drop_id, count(*) AS book_count, count(*) FILTER (is_stored) AS stored_count,
       count(*) FILTER (NOT is_stored AND NOT is_first) AS repeat_count,
       count(*) FILTER (NOT is_stored AND is_first) AS new_count
FROM judged
GROUP BY drop_id
