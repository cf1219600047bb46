SELECT CAST(trunc(avg(number_of_pages)) AS INTEGER) AS average_pages FROM ${delivered_books}
