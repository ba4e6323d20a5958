-- Clients and their sales by standard type and draft label.
-- uses: client_dimension, rule_chain_relabel
SELECT client_type, type_label, count(DISTINCT c.row_id) AS n_clients, count(s.row_id) AS n_sales,
       coalesce(sum(demand), 0)::BIGINT AS total_demand
FROM client_dimension c
JOIN rule_chain_relabel r ON r.row_id = c.row_id
LEFT JOIN weekly_sales s ON s.client_id IS NOT DISTINCT FROM c.client_id
GROUP BY client_type, type_label
