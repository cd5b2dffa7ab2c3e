-- Adds document to a relation bodies, which the enclosing statement defines: body, if it is one standard JSON object.
-- DuckDB also takes trailing commas, NaN and Infinity, so these are looked for outside of strings.
SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^[ \t\r\n]*\{')
                AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
               THEN body END::JSON AS document
FROM bodies
