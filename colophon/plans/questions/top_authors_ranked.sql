SELECT author_id, count(*) AS book_count
FROM ${delivered_books}
GROUP BY author_id
QUALIFY dense_rank() OVER (ORDER BY count(*) DESC) <= 5
