SELECT title, number_of_pages
FROM ${delivered_books}
QUALIFY rank() OVER (ORDER BY number_of_pages DESC) = 1
