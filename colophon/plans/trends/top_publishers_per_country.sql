WITH entries AS (
    SELECT publish_country, total, unnest(list_distinct(publishers)) AS publisher
    FROM (SELECT *, count(*) OVER (PARTITION BY publish_country) AS total FROM stored_books)
    WHERE publish_country IS NOT NULL
)
SELECT publish_country,
       CAST(row_number() OVER (PARTITION BY publish_country ORDER BY count(*) DESC, publisher)
            AS INTEGER) AS place,
       publisher, count(*) AS book_count, count(*) / total AS book_share
FROM entries
GROUP BY publish_country, publisher, total
QUALIFY place <= 5
