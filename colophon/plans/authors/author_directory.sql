WITH names AS (
    SELECT record_key, coalesce(nullif(name, ''), nullif(personal_name, '')) AS author_name
    FROM dump_records
    WHERE author_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_key ORDER BY latest_revision DESC NULLS LAST, record_id DESC
    ) = 1
)
SELECT author_id, author_name, count(*) AS book_count
FROM stored_books LEFT JOIN names ON record_key = '/authors/' || author_id
WHERE author_id IS NOT NULL
GROUP BY ALL
