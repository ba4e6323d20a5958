-- The client names that contain each search term.
-- uses: client_dimension
SELECT term, client_name, count(*) AS n_clients,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY term) AS pct,
       row_number() OVER (PARTITION BY term ORDER BY count(*) DESC, client_name) AS rank_no
FROM client_dimension
JOIN (VALUES ('TIENDITA'), ('OXXO'), ('ABARROTES'), ('SUPER')) terms (term) ON contains(client_name, term)
GROUP BY term, client_name
