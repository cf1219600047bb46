SELECT * FROM stored_books WHERE number_of_pages > 48 AND publish_year BETWEEN 1900 AND 2023
UNION ALL
SELECT title, genres, copyright_date, list_transform(languages, lambda entry: entry.key),
       try_cast(latest_revision AS INTEGER), url, CAST(number_of_pages AS INTEGER), publish_country,
       series, publishers, isbn_10, isbn_13, author_id, publish_year
FROM ${dated_records}
WHERE title_ok AND authors_ok AND number_of_pages BETWEEN 49 AND 2147483647
  AND publish_year BETWEEN 1900 AND 2023
