-- The accepted lines of the delivered client files, typed.
WITH body AS (
    SELECT line_id, file_name, regexp_replace(line_text, '\r$', '') AS line
    FROM client_csv_lines
    QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)
),
matched AS (
    SELECT line_id, file_name,
           regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*)(,)("(?:[^"]|"")*"|[^,"]*)$',
                          ['id', 'comma', 'name']) AS found
    FROM body
),
unquoted AS (
    SELECT line_id, file_name, list_transform([found.id, found.name], lambda field: nullif(nullif(
               if(field LIKE '"%', replace(regexp_extract(field, '(?s)^"(.*)"$', 1), '""', '"'), field),
               ''), 'NA')) AS texts
    FROM matched
    WHERE found.comma = ','
)
SELECT line_id, file_name, try_cast(texts[1] AS BIGINT) AS client_id, texts[2] AS client_name
FROM unquoted
WHERE texts[1] IS NULL OR (regexp_full_match(texts[1], '-?[0-9]+') AND client_id IS NOT NULL)
