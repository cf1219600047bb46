WITH active AS (
    SELECT DISTINCT author_id, publish_year
    FROM stored_books WHERE author_id IS NOT NULL AND publish_year IS NOT NULL
), judged AS (
    SELECT publish_year,
           NOT EXISTS (FROM active earlier WHERE earlier.author_id = now.author_id
                       AND earlier.publish_year < now.publish_year) AS is_new,
           EXISTS (FROM active earlier WHERE earlier.author_id = now.author_id
                   AND earlier.publish_year = CAST(now.publish_year AS BIGINT) - 1) AS is_back
    FROM active now
)
SELECT publish_year, count(*) AS author_count, count(*) FILTER (is_new) AS new_count,
       count(*) FILTER (is_back) AS returning_count,
       (SELECT count(DISTINCT author_id) FROM active WHERE publish_year <= judged.publish_year)
           AS authors_so_far
FROM judged
GROUP BY publish_year
