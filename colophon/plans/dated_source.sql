-- The rows of `source` with their year, their main author and the cleansing rules they pass.
WITH split AS (
    SELECT *, regexp_extract(
        lower(publish_date),
        '^ *(?:(january|february|march|april|may|june|july|august|september|october|november'
            || '|december|jan|feb|mar|apr|jun|jul|aug|sep|oct|nov|dec) +(?:([0-9]{1,2}), +)?)?'
            || '([0-9]{4})(?:[^0-9]|$)',
        ['month', 'day', 'year']
    ) AS part
    FROM source
), dated AS (
    SELECT * EXCLUDE (part),
           CASE WHEN part.day = ''
                  OR try_strptime(concat_ws(' ', part.month[:3], part.day, part.year), '%b %d %Y')
                     IS NOT NULL
                THEN try_cast(part.year AS INTEGER) END AS publish_year,
           replace(authors[1].key, '/authors/', '') AS author_id
    FROM split
), checked AS (
    SELECT *,
           coalesce(title <> '', false) AS title_ok,
           authors IS NOT NULL AS authors_ok,
           coalesce(publish_date <> '', false) AS date_ok,
           coalesce(number_of_pages BETWEEN 21 AND 2147483647, false) AS pages_ok,
           coalesce(publish_year BETWEEN 1950 AND 2022, false) AS year_ok
    FROM dated
)
SELECT *, title_ok AND authors_ok AND date_ok AND pages_ok AND year_ok AS is_book FROM checked
