-- Requests with the JSON type of their body, null unless it is strict JSON.
-- DuckDB also accepts trailing commas, NaN and Infinity, so these are looked for outside the strings.
SELECT *,
       CASE WHEN json_valid(body)
             AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN json_type(body) END AS kind
FROM ingest_requests
