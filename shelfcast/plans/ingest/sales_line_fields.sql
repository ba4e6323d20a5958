-- Every delivered sales line as a list of unquoted fields (null if blank), beside its file's header.
WITH split AS (
    SELECT line_id, file_name,
           list_transform(
               regexp_extract_all(
                   ',' || nullif(regexp_replace(line_text, '\r$', ''), ''),
                   ',((?:[^,"]|"[^"]*"?)*)', 1),
               lambda field: regexp_replace(field, '(?s)^"(.*)"$', '\1')) AS fields
    FROM sales_csv_lines
)
SELECT *, row_number() OVER in_file = 1 AS is_header, first_value(fields) OVER in_file AS header
FROM split
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)
