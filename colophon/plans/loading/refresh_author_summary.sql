SELECT author_id, count(*) AS book_count, count(*) FILTER (added) AS added_count,
       min(publish_year) AS first_year, max(publish_year) AS last_year
FROM (
    SELECT author_id, publish_year, false AS added FROM stored_books
    UNION ALL
    SELECT author_id, publish_year, true FROM ${delivered_books}
)
GROUP BY author_id
