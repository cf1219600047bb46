SELECT * FROM ${delivered_books} WHERE contains(lower(title), 'harry potter')
