SELECT genre, title, author_id, number_of_pages
FROM ${book_genres}
WHERE number_of_pages IS NOT NULL
QUALIFY rank() OVER (PARTITION BY genre ORDER BY number_of_pages DESC) = 1
