-- The lines that are not blank, each with its JSON object, or null if it is not exactly one.
SELECT *, CASE WHEN json_valid(line) AND ltrim(line, E' \t') LIKE '{%' THEN line END::JSON AS object
FROM dump_lines
WHERE trim(line, ' ') <> ''
