-- Each stored book once for each of its distinct genres.
SELECT *, unnest(list_distinct(genres)) AS genre
FROM (SELECT *, row_number() OVER () AS book FROM stored_books)
