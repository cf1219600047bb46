WITH undated AS (
    SELECT record_id, publish_date, further.publish_year AS by_format,
           list_max([CAST(run AS INTEGER) FOR run IN regexp_extract_all(copyright_date, '[0-9]+')
                     IF length(run) = 4]) AS by_copyright
    FROM ${dated_records} AS record LEFT JOIN ${further_formats} AS further USING (publish_date)
    WHERE record.publish_year IS NULL AND title_ok AND authors_ok AND pages_ok
)
SELECT record_id, publish_date, coalesce(by_format, by_copyright) AS publish_year,
       if(by_format IS NULL, 'copyright', 'format') AS year_source
FROM undated
WHERE publish_year BETWEEN 1950 AND 2022
