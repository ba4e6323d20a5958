-- The clients of each type.
-- uses: client_dimension
SELECT row_number() OVER (ORDER BY count(*) DESC, client_type)::INTEGER AS rank_no, client_type,
       count(*) AS n_clients, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM client_dimension
GROUP BY client_type
