-- Client ids with several rows, and whether those rows differ in type.
-- uses: classified_client_names
SELECT client_id, count(*) AS n_rows, count(DISTINCT [c.client_name]) AS n_names,
       first(c.client_name ORDER BY row_id) AS kept_name,
       count(DISTINCT [client_type]) > 1 AS type_conflict
FROM client_list c
JOIN classified_client_names t ON c.client_name IS NOT DISTINCT FROM t.client_name
GROUP BY client_id
HAVING count(*) > 1
