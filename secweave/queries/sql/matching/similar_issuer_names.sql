-- DuckDB counts edits in bytes, so each non-ASCII character first becomes one byte that no name uses.
WITH names AS (SELECT DISTINCT upper(trim(issuer_name)) AS name FROM securities WHERE name <> ''),
letters AS (SELECT DISTINCT unnest(string_split(name, '')) AS letter FROM names), narrowed AS (
    SELECT name, translate(
        name,
        (SELECT ifnull(string_agg(letter, ''), '') FROM letters WHERE unicode(letter) > 127),
        (SELECT string_agg(chr(code::INTEGER), '') FROM range(1, 128) codes(code)
        WHERE chr(code::INTEGER) NOT IN (FROM letters))
    ) AS bytes
    FROM names
)
SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.bytes, b.bytes)::INTEGER AS distance
FROM narrowed a JOIN narrowed b ON a.name < b.name AND length(b.name) BETWEEN length(a.name) - 2 AND length(a.name) + 2
WHERE distance <= 2
