WITH books AS (SELECT * FROM stored_books)
SELECT * FROM ${six_answers}
