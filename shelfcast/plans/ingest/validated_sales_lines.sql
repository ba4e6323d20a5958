-- The outcome of every delivered sales line after the header, and its eleven values as text.
-- uses: sales_line_fields
WITH placed AS (
    -- The header names of the sales files.
    SELECT *, list_transform(
        ['Semana', 'Agencia_ID', 'Canal_ID', 'Ruta_SAK', 'Cliente_ID', 'Producto_ID',
         'Venta_uni_hoy', 'Venta_hoy', 'Dev_uni_proxima', 'Dev_proxima', 'Demanda_uni_equil'],
        lambda name: list_position(header, name)) AS places
    FROM sales_line_fields
    WHERE NOT is_header
),
picked AS (
    SELECT *, list_transform(places, lambda place: nullif(nullif(fields[place], ''), 'NA')) AS texts
    FROM placed
)
SELECT line_id, file_name, texts,
       CASE WHEN fields IS NULL THEN 'blank'
            WHEN list_count(places) < 11 THEN 'bad_header'
            WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN list_bool_and(list_transform(texts, lambda x, i: x IS NULL OR CASE
                WHEN i IN (8, 10) THEN regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')
                                       AND coalesce(isfinite(try_cast(x AS DOUBLE)), false)
                WHEN NOT regexp_full_match(x, '-?[0-9]+') THEN false
                WHEN i BETWEEN 2 AND 6 THEN try_cast(x AS BIGINT) IS NOT NULL
                ELSE try_cast(x AS INTEGER) IS NOT NULL END)) THEN 'accepted'
            ELSE 'bad_value' END AS outcome
FROM picked
