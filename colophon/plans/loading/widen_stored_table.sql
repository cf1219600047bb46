WITH source AS (SELECT * FROM ${line_fields})
SELECT *, NULL::VARCHAR AS record_key, NULL::VARCHAR[] AS subjects, NULL::BOOLEAN AS in_print
FROM stored_books
UNION ALL
SELECT title, genres, copyright_date, list_transform(languages, lambda entry: entry.key),
       try_cast(latest_revision AS INTEGER), url, CAST(number_of_pages AS INTEGER), publish_country,
       series, publishers, isbn_10, isbn_13, author_id, publish_year,
       CASE WHEN json_type(object, 'record_key') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN object ->> 'record_key' END,
       CASE WHEN json_type(object, 'subjects') = 'ARRAY' THEN object ->> '$.subjects[*]' END,
       CASE WHEN json_type(object, 'in_print') = 'BOOLEAN' THEN (object ->> 'in_print') = 'true' END
FROM ${dated_source}
WHERE is_book
