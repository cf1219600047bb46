SELECT DISTINCT * FROM stored_books
