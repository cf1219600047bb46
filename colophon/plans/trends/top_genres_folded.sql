WITH spellings AS (
    SELECT book, genre AS spelling,
           trim(regexp_replace(lower(genre), '[^\p{L}\p{M}\p{N}]+', ' ', 'g'), ' ') AS merged
    FROM ${book_genres}
)
SELECT merged AS genre, count(DISTINCT book) AS book_count,
       count(DISTINCT spelling) AS spelling_count
FROM spellings
WHERE merged <> ''
GROUP BY merged
QUALIFY dense_rank() OVER (ORDER BY count(DISTINCT book) DESC) <= 5
