SELECT author_id, count(*) AS book_count, max(publish_year) AS newest_year
FROM ${delivered_books}
GROUP BY author_id
