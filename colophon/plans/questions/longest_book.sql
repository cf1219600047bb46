SELECT title, number_of_pages FROM ${delivered_books} ORDER BY number_of_pages DESC, title LIMIT 1
