WITH entries AS MATERIALIZED (
    SELECT book, genre, count(*) OVER (PARTITION BY genre) AS own FROM ${book_genres}
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS book_count,
       count(*) * (SELECT count(DISTINCT book) FROM entries) / (a.own * b.own) AS lift
FROM entries a JOIN entries b ON a.book = b.book AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.own, b.own
