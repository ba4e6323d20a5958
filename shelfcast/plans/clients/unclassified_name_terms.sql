-- The words in the names of the two catch-all client types.
-- uses: client_dimension
WITH vague AS (
    SELECT *, count(*) OVER (PARTITION BY client_type) AS type_size
    FROM client_dimension
    WHERE client_type IN ('SEM IDENTIFICACAO', 'FRANQUIA PEQUENA')
)
SELECT client_type, term, count(DISTINCT row_id) AS n_clients, 100 * n_clients / type_size AS pct
FROM (SELECT *, unnest(regexp_extract_all(client_name, '[^ \t\r\n]+')) AS term FROM vague)
GROUP BY client_type, term, type_size
