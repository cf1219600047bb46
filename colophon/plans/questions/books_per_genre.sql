SELECT genre, count(*) AS book_count
FROM (SELECT unnest(genres) AS genre FROM stored_books)
GROUP BY genre
