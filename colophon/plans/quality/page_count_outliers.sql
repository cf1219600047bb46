WITH years AS (
    SELECT publish_year, list_sort(list(CAST(number_of_pages AS BIGINT))) AS pages, count(*) AS n
    FROM stored_books WHERE number_of_pages IS NOT NULL GROUP BY publish_year
), fences AS (
    SELECT publish_year, pages[(n + 3) // 4] AS q1, pages[(3 * n + 3) // 4] AS q3,
           q3 + 3 * (q3 - q1) AS fence
    FROM years
)
SELECT title, author_id, publish_year, number_of_pages, fence
FROM stored_books JOIN fences USING (publish_year)
WHERE number_of_pages > fence
