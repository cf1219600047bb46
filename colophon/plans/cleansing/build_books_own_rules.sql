SELECT record_id, title, CAST(number_of_pages AS INTEGER) AS number_of_pages, author_id,
       publish_year
FROM ${dated_records}
WHERE title_ok AND number_of_pages BETWEEN 49 AND 2147483647 AND publish_year BETWEEN 1900 AND 1999
