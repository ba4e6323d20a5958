-- Each client's first row, with its type.
-- uses: classified_client_names
SELECT client_id, row_id, c.client_name, client_type
FROM client_list c
JOIN classified_client_names t ON c.client_name IS NOT DISTINCT FROM t.client_name
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY row_id) = 1
