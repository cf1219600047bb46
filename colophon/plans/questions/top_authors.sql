SELECT author_id, count(*) AS book_count
FROM ${delivered_books}
GROUP BY author_id
ORDER BY book_count DESC, author_id NULLS LAST
LIMIT 5
