SELECT publish_country, count(*) AS book_count, count(DISTINCT author_id) AS author_count,
       max(number_of_pages) AS max_pages
FROM stored_books
WHERE publish_year > 1999
GROUP BY ALL
