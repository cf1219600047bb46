SELECT genre, count(*) AS book_count
FROM (SELECT unnest(genres) AS genre FROM ${delivered_books})
GROUP BY genre
QUALIFY dense_rank() OVER (ORDER BY count(*) DESC) <= 5
