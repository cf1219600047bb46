WITH typed AS (
    SELECT book, title, unnest(list_concat(isbn_10, isbn_13)) AS isbn
    FROM (SELECT *, row_number() OVER () AS book FROM stored_books)
)
SELECT isbn_13 AS isbn, count(DISTINCT book) AS book_count, count(DISTINCT title) AS title_count,
       min(title) AS title
FROM ${sound_isbns}
GROUP BY isbn_13
