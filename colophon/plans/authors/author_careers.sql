WITH careers AS (
    SELECT author_id, count(*) AS book_count, list(DISTINCT CAST(publish_year AS BIGINT)) AS years
    FROM stored_books
    WHERE author_id IS NOT NULL AND publish_year IS NOT NULL
    GROUP BY author_id
), runs AS (
    SELECT *, list_sort([year FOR year IN years IF NOT list_contains(years, year - 1)]) AS starts,
           list_sort([year FOR year IN years IF NOT list_contains(years, year + 1)]) AS ends
    FROM careers
)
SELECT author_id, book_count, CAST(list_min(years) AS INTEGER) AS first_year,
       CAST(list_max(years) AS INTEGER) AS last_year, CAST(len(years) AS INTEGER) AS active_years,
       CAST(list_max([run[2] - run[1] + 1 FOR run IN list_zip(starts, ends)]) AS INTEGER)
           AS longest_streak
FROM runs
