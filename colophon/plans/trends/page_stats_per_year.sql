SELECT publish_year, count(*) AS book_count, min(number_of_pages) AS min_pages,
       max(number_of_pages) AS max_pages, avg(number_of_pages) AS mean_pages,
       median(CAST(number_of_pages AS DOUBLE)) AS median_pages
FROM stored_books
WHERE number_of_pages IS NOT NULL
GROUP BY publish_year
