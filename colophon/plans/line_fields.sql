-- The raw fields of each line that is not blank, and its object. A mistyped field is null.
SELECT CASE WHEN json_type(object, 'title') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN object ->> 'title' END AS title,
       CASE WHEN json_type(object, 'genres') = 'ARRAY'
            THEN object ->> '$.genres[*]' END AS genres,
       CASE WHEN json_type(object, 'authors') = 'ARRAY'
             AND list_has_all(['OBJECT', 'NULL'], json_type(object, '$.authors[*]'))
            THEN json_transform(object -> 'authors', '[{"key": "VARCHAR"}]') END AS authors,
       CASE WHEN json_type(object, 'copyright_date') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN object ->> 'copyright_date' END AS copyright_date,
       CASE WHEN json_type(object, 'languages') = 'ARRAY'
             AND list_has_all(['OBJECT', 'NULL'], json_type(object, '$.languages[*]'))
            THEN json_transform(object -> 'languages', '[{"key": "VARCHAR"}]') END AS languages,
       CASE WHEN json_type(object, 'latest_revision') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(object ->> 'latest_revision' AS BIGINT) END AS latest_revision,
       CASE WHEN json_type(object, 'url') = 'ARRAY'
            THEN object ->> '$.url[*]' END AS url,
       CASE WHEN json_type(object, 'number_of_pages') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(object ->> 'number_of_pages' AS BIGINT) END AS number_of_pages,
       CASE WHEN json_type(object, 'publish_date') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN object ->> 'publish_date' END AS publish_date,
       CASE WHEN json_type(object, 'publish_country') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN object ->> 'publish_country' END AS publish_country,
       CASE WHEN json_type(object, 'series') = 'ARRAY'
            THEN object ->> '$.series[*]' END AS series,
       CASE WHEN json_type(object, 'publishers') = 'ARRAY'
            THEN object ->> '$.publishers[*]' END AS publishers,
       CASE WHEN json_type(object, 'isbn_10') = 'ARRAY'
            THEN object ->> '$.isbn_10[*]' END AS isbn_10,
       CASE WHEN json_type(object, 'isbn_13') = 'ARRAY'
            THEN object ->> '$.isbn_13[*]' END AS isbn_13,
       CASE WHEN json_type(object, 'name') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN object ->> 'name' END AS name,
       CASE WHEN json_type(object, 'personal_name') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN object ->> 'personal_name' END AS personal_name,
       object
FROM ${line_objects}
