-- Each client type's share of the leading brand against its share of all demand.
-- uses: demand_by_client_type, brand_demand_by_client_type
SELECT o.client_type, o.pct AS overall_pct, if(b.rank_no IS NULL, 0, b.pct) AS brand_pct,
       brand_pct / nullif(overall_pct, 0) AS lift
FROM demand_by_client_type o
LEFT JOIN brand_demand_by_client_type b ON o.client_type IS NOT DISTINCT FROM b.client_type
