-- The narrowest type that holds all values of each column of each delivered sales file.
-- uses: sales_line_fields
WITH cells AS (
    SELECT file_name, is_header, generate_subscripts(header, 1) AS column_no,
           unnest(header) AS column_name, unnest(fields) AS field
    FROM sales_line_fields
    WHERE len(fields) = len(header)
),
known AS (
    SELECT *, CASE WHEN NOT is_header AND field NOT IN ('', 'NA') THEN field END AS x,
           CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN x END AS whole
    FROM cells
)
SELECT file_name, column_no::INTEGER AS column_no, column_name, count(x) AS n_values,
       CASE WHEN count(x) = 0 THEN 'empty'
            WHEN count(try_cast(whole AS INTEGER)) = count(x) THEN 'int'
            WHEN count(try_cast(whole AS BIGINT)) = count(x) THEN 'bigint'
            WHEN bool_and(regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM known
GROUP BY file_name, column_no, column_name
