SELECT * FROM ${line_books}
