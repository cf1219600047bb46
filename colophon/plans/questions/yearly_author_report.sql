SELECT publish_year, count(DISTINCT author_id) AS author_count
FROM ${delivered_books}
GROUP BY publish_year
ORDER BY publish_year DESC
