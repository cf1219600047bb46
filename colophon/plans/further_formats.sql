-- Each distinct publishing date with the first of eight further formats that fits it.
WITH formats (format_number, shape, layout) AS (
    VALUES (1, '[0-9]{4}-[0-9]{2}-[0-9]{2}', '%Y-%m-%d'),
           (2, '[0-9]{2}/[0-9]{2}/[0-9]{4}', '%m/%d/%Y'),
           (3, '[0-9]{2}/[0-9]{2}/[0-9]{4}', '%d/%m/%Y'),
           (4, '[0-9]{1,2} [a-z]+ [0-9]{4}', '%d %B %Y'),
           (5, '[a-z]+ [0-9]{1,2} [0-9]{4}', '%B %d %Y'),
           (6, '[0-9]{8}', '%Y%m%d'),
           (7, 'c[0-9]{4}', 'c%Y'),
           (8, '\[[0-9]{4}\]', '[%Y]')
), texts AS (
    SELECT publish_date, lower(publish_date) AS text, count(*) AS record_count
    FROM dump_records WHERE publish_date IS NOT NULL GROUP BY ALL
), tried AS (
    SELECT publish_date, format_number,
           year(CASE layout
                WHEN '%Y-%m-%d' THEN try_strptime(text, '%Y-%m-%d')
                WHEN '%m/%d/%Y' THEN try_strptime(text, '%m/%d/%Y')
                WHEN '%d/%m/%Y' THEN try_strptime(text, '%d/%m/%Y')
                WHEN '%d %B %Y' THEN try_strptime(text, '%d %B %Y')
                WHEN '%B %d %Y' THEN try_strptime(text, '%B %d %Y')
                WHEN '%Y%m%d' THEN try_strptime(text, '%Y%m%d')
                WHEN 'c%Y' THEN try_strptime(text, 'c%Y')
                WHEN '[%Y]' THEN try_strptime(text, '[%Y]') END) AS year
    FROM texts JOIN formats ON regexp_full_match(text, shape)
), first_fit AS (
    SELECT publish_date, min(format_number) AS format_number, arg_min(year, format_number) AS year
    FROM tried WHERE year IS NOT NULL GROUP BY ALL
)
SELECT publish_date, format_number, CAST(year AS INTEGER) AS publish_year, record_count
FROM texts LEFT JOIN first_fit USING (publish_date)
