-- The rows of `typed`, which has a column `isbn`, with the shape and check sums of that text.
WITH compacted AS (
    SELECT *, upper(replace(replace(isbn, '-', ''), ' ', '')) AS compact FROM typed
), split AS (
    SELECT *,
           regexp_full_match(compact, '[0-9]{9}[0-9X]') AS shape_10,
           regexp_full_match(compact, '97[89][0-9]{10}') AS shape_13,
           [CASE WHEN c = 'X' THEN 10 ELSE try_cast(c AS INTEGER) END
            FOR c IN string_split(compact, '')] AS digits
    FROM compacted
)
SELECT *,
       list_sum(list_transform(digits, lambda d, i: d * (11 - i))) % 11 = 0 AS sum_10,
       list_sum(list_transform(digits, lambda d, i: d * (3 - 2 * (i % 2)))) % 10 = 0 AS sum_13
FROM split
