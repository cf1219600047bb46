SELECT genre, count(*) AS book_count
FROM (SELECT unnest(genres) AS genre FROM ${delivered_books})
GROUP BY genre
ORDER BY book_count DESC, genre NULLS LAST
LIMIT 5
