SELECT record_id, title, genres, [entry.key FOR entry IN authors] AS authors, copyright_date,
       [entry.key FOR entry IN languages] AS languages, latest_revision, url, number_of_pages,
       publish_date, publish_country, series, publishers, isbn_10, isbn_13
FROM dump_records
WHERE length(title) > 0 AND authors IS NOT NULL AND length(publish_date) > 0
  AND number_of_pages >= 21
