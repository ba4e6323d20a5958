-- The demand of each client type.
-- uses: client_dimension
SELECT row_number() OVER (ORDER BY sum(demand) DESC NULLS LAST, client_type)::INTEGER AS rank_no,
       client_type, sum(demand)::BIGINT AS total_demand,
       100 * sum(demand) / nullif(sum(sum(demand)) OVER (), 0) AS pct
FROM weekly_sales s
LEFT JOIN client_dimension c ON s.client_id IS NOT DISTINCT FROM c.client_id
GROUP BY client_type
