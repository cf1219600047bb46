SELECT title, author_id, publish_year, unnest(genres) AS genre FROM stored_books
