-- The rows of `typed` whose `isbn` is sound, with its thirteen digits as `isbn_13`.
SELECT *,
       CASE WHEN shape_13 THEN compact
            ELSE '978' || compact[:9] || (1000 - list_sum(list_transform(
                [9, 7, 8] || digits[:9], lambda d, i: d * (3 - 2 * (i % 2))
            ))) % 10 END AS isbn_13
FROM ${checked_isbns}
WHERE (shape_10 AND sum_10) OR (shape_13 AND sum_13)
