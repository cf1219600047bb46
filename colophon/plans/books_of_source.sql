-- The books among the rows of `source`, in the columns of the books table.
SELECT title, genres, copyright_date,
       list_transform(languages, lambda entry: entry.key) AS languages,
       try_cast(latest_revision AS INTEGER) AS latest_revision,
       url, CAST(number_of_pages AS INTEGER) AS number_of_pages, publish_country, series,
       publishers, isbn_10, isbn_13, author_id, publish_year
FROM ${dated_source}
WHERE is_book
