SELECT * FROM stored_books UNION ALL SELECT * FROM ${delivered_books}
