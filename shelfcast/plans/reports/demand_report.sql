-- The ranked sections of the exploratory report in one table.
-- uses: client_name_frequency, client_type_frequency, demand_by_product, demand_by_client_type
-- uses: brand_demand_by_client_type, demand_by_state, weekly_mean_demand
SELECT 'client_name_frequency' AS section, rank_no, client_name AS category,
       n_clients::DOUBLE AS amount, pct
FROM client_name_frequency
UNION ALL SELECT 'client_type_frequency', * FROM client_type_frequency
UNION ALL SELECT 'demand_by_product', * FROM demand_by_product
UNION ALL SELECT 'demand_by_client_type', * FROM demand_by_client_type
UNION ALL SELECT 'brand_demand_by_client_type', * FROM brand_demand_by_client_type
UNION ALL SELECT 'demand_by_state', * FROM demand_by_state
UNION ALL
SELECT 'weekly_mean_demand', row_number() OVER (ORDER BY week)::INTEGER, week::VARCHAR, mean_demand, NULL
FROM weekly_mean_demand
