WITH typed AS (
    SELECT record_id, 'isbn_10' AS field, generate_subscripts(isbn_10, 1) AS place,
           unnest(isbn_10) AS isbn
    FROM dump_records
    UNION ALL
    SELECT record_id, 'isbn_13', generate_subscripts(isbn_13, 1), unnest(isbn_13) FROM dump_records
)
SELECT record_id, field, CAST(place AS INTEGER) AS place, isbn,
       CASE WHEN coalesce(compact, '') = '' THEN 'empty'
            WHEN NOT if(field = 'isbn_10', shape_10, shape_13) THEN 'malformed'
            WHEN NOT if(field = 'isbn_10', sum_10, sum_13) THEN 'check_digit' END AS problem
FROM ${checked_isbns}
WHERE problem IS NOT NULL
