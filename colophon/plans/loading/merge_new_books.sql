SELECT * FROM ${delivered_books} EXCEPT SELECT * FROM stored_books
