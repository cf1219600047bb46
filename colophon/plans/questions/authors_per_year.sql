SELECT publish_year, count(DISTINCT author_id) AS author_count FROM stored_books GROUP BY ALL
