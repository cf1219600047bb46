SELECT regexp_replace(regexp_replace(publish_date, '[0-9]', '9', 'g'), '[A-Za-z]+', 'a', 'g')
           AS shape,
       count(*) AS record_count, count(DISTINCT publish_date) AS text_count,
       min(publish_date) AS example
FROM ${dated_records}
WHERE date_ok AND publish_year IS NULL
GROUP BY shape
