WITH entries AS (
    SELECT book, publish_country, author_id,
           unnest(if(len(list_distinct(languages)) > 0, list_distinct(languages), [NULL]))
               AS language
    FROM (SELECT *, row_number() OVER () AS book FROM stored_books)
)
SELECT ['both', 'country', 'language', 'all'][grouping(publish_country, language) + 1] AS grain,
       publish_country, language, count(DISTINCT book) AS book_count,
       count(DISTINCT author_id) AS author_count
FROM entries
GROUP BY CUBE (publish_country, language)
