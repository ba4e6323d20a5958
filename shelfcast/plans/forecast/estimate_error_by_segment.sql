-- The error of the estimates per state and client type.
-- uses: estimated_sales, client_dimension
SELECT state, client_type, count(*) AS n_rows, avg(demand) AS mean_demand,
       avg(estimate) AS mean_estimate, sqrt(avg(squared_residual)) AS rmse,
       CASE WHEN min(demand) < max(demand) THEN 1 - avg(squared_residual) / var_pop(demand) END AS r2
FROM estimated_sales s
LEFT JOIN client_dimension c ON s.client_id IS NOT DISTINCT FROM c.client_id
LEFT JOIN depots d ON s.depot_id IS NOT DISTINCT FROM d.depot_id
GROUP BY state, client_type
