-- One row per column of the four inputs.
WITH cells AS (
    SELECT 'weekly_sales' AS table_name, *
    FROM (SELECT row_number() OVER (ORDER BY row_id) AS place, COLUMNS(*)::VARCHAR FROM weekly_sales)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE place)))
    UNION ALL
    SELECT 'client_list', *
    FROM (SELECT row_number() OVER (ORDER BY row_id) AS place, COLUMNS(*)::VARCHAR FROM client_list)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE place)))
    UNION ALL
    SELECT 'products', *
    FROM (SELECT row_number() OVER (ORDER BY product_id, product_name) AS place, COLUMNS(*)::VARCHAR
          FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE place)))
    UNION ALL
    SELECT 'depots', *
    FROM (SELECT row_number() OVER (ORDER BY depot_id, town, state) AS place, COLUMNS(*)::VARCHAR
          FROM depots)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE place)))
),
layout AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS column_no,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('weekly_sales', 'client_list', 'products', 'depots')
),
known AS (
    SELECT *, if(data_type = 'double' AND cell LIKE '%nan', NULL, cell) AS known_cell
    FROM layout LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, column_no, data_type, count(place) AS n_rows,
       count(place) - count(known_cell) AS n_missing,
       (max(known_cell) FILTER (place = 1 AND data_type <> 'string'))::DOUBLE AS first_number,
       max(known_cell) FILTER (place = 1 AND data_type = 'string') AS first_text
FROM known
GROUP BY table_name, column_name, column_no, data_type
