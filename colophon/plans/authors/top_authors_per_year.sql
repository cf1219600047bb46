SELECT publish_year,
       CAST(row_number() OVER (PARTITION BY publish_year ORDER BY count(*) DESC, author_id)
            AS INTEGER) AS place,
       author_id, count(*) AS book_count
FROM stored_books
WHERE publish_year IS NOT NULL AND author_id IS NOT NULL
GROUP BY publish_year, author_id
QUALIFY place <= 5
