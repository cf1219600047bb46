-- The six catalogue questions, asked of `books`.
WITH authors AS (
    SELECT author_id, count(*) AS n FROM books GROUP BY ALL
), genres AS (
    SELECT genre, count(*) AS n FROM (SELECT unnest(genres) AS genre FROM books) GROUP BY ALL
)
SELECT 1 AS question, title AS label, CAST(number_of_pages AS BIGINT) AS amount
FROM books WHERE contains(lower(title), 'harry potter')
UNION ALL
SELECT 2, title, number_of_pages
FROM books WHERE number_of_pages = (SELECT max(number_of_pages) FROM books)
UNION ALL
(SELECT 3, author_id, n FROM authors QUALIFY dense_rank() OVER (ORDER BY n DESC) <= 5)
UNION ALL
(SELECT 4, genre, n FROM genres QUALIFY dense_rank() OVER (ORDER BY n DESC) <= 5)
UNION ALL
SELECT 5, NULL, CAST(trunc(avg(number_of_pages)) AS BIGINT) FROM books
UNION ALL
SELECT 6, CAST(publish_year AS VARCHAR), count(DISTINCT author_id) FROM books GROUP BY publish_year
