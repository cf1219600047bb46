SELECT author_id, count(*) AS book_count FROM stored_books GROUP BY author_id
