-- The 20 most common client names.
-- uses: client_dimension
SELECT row_number() OVER (ORDER BY count(*) DESC, client_name)::INTEGER AS rank_no, client_name,
       count(*) AS n_clients, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM client_dimension
GROUP BY client_name
QUALIFY rank_no <= 20
