SELECT author_id,
       trim(regexp_replace(lower(title), '[^\p{L}\p{M}\p{N}]+', ' ', 'g'), ' ') AS work_title,
       count(*) AS edition_count, min(publish_year) AS first_year, max(publish_year) AS last_year
FROM stored_books
WHERE author_id IS NOT NULL AND work_title <> ''
GROUP BY author_id, work_title
