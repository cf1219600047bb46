WITH faults AS (
    SELECT author_id,
           title IS NULL OR title = '' AS bad_title,
           number_of_pages IS NULL OR number_of_pages <= 20 AS bad_pages,
           publish_year IS NULL OR publish_year NOT BETWEEN 1950 AND 2022 AS bad_year
    FROM stored_books
)
SELECT count(*) AS row_count,
       count(*) FILTER (bad_title) AS bad_titles,
       count(*) FILTER (bad_pages) AS bad_pages,
       count(*) FILTER (bad_year) AS bad_years,
       count(*) FILTER (bad_title OR bad_pages OR bad_year) AS bad_rows,
       count(*) FILTER (author_id IS NULL OR author_id = '') AS no_author,
       count(*) FILTER (contains(author_id, '/')) AS prefixed_authors,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stored_books)) AS surplus_copies
FROM faults
