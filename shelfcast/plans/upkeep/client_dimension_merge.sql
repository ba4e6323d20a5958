-- The listed clients, and the first delivered line of every other client.
-- uses: client_dimension, client_csv_load, classified_client_names
SELECT client_id, client_name, client_type, 'list' AS origin FROM client_dimension
UNION ALL
SELECT client_id, d.client_name, client_type, 'delivery'
FROM client_csv_load d
JOIN classified_client_names t ON d.client_name IS NOT DISTINCT FROM t.client_name
WHERE NOT EXISTS (FROM client_list c WHERE c.client_id IS NOT DISTINCT FROM d.client_id)
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY line_id) = 1
