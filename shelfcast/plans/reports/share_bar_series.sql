-- The bars of the three share charts, shortest first.
-- uses: demand_by_client_type, brand_demand_by_client_type, demand_by_state
WITH bars AS (
    SELECT 'client_type' AS chart, client_type AS category, pct FROM demand_by_client_type
    UNION ALL
    SELECT 'brand_client_type', client_type, pct FROM brand_demand_by_client_type
    UNION ALL
    SELECT 'state', state, pct FROM demand_by_state
)
SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY pct, category)::INTEGER AS bar_no,
       category, pct
FROM bars
