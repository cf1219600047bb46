SELECT publish_year, count(*) AS book_count, count(DISTINCT author_id) AS author_count,
       CAST(trunc(avg(number_of_pages)) AS INTEGER) AS average_pages,
       max(number_of_pages) AS max_pages
FROM ${delivered_books}
GROUP BY publish_year
