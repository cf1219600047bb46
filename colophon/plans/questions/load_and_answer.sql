WITH books AS (SELECT * FROM ${line_books})
SELECT * FROM ${six_answers}
