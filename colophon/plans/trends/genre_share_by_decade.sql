WITH entries AS (
    SELECT book, genre, CAST(floor(publish_year / 10) * 10 AS INTEGER) AS decade
    FROM ${book_genres} WHERE publish_year IS NOT NULL
), totals AS (
    SELECT decade, count(DISTINCT book) AS total FROM entries GROUP BY decade
), shares AS (
    SELECT decade, genre, count(*) AS book_count, count(*) / total AS book_share
    FROM entries JOIN totals USING (decade)
    GROUP BY decade, genre, total
)
SELECT now.*,
       CASE WHEN now.decade - 10 IN (SELECT decade FROM totals)
            THEN coalesce(earlier.book_share, 0) END AS previous_share
FROM shares now
LEFT JOIN shares earlier ON earlier.genre = now.genre AND earlier.decade = now.decade - 10
