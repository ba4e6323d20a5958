-- The share of units and pesos returned, per short product name and week.
-- uses: sales_with_product
SELECT short_name, week,
       coalesce(sum(sold_units), 0)::BIGINT AS units_sold,
       coalesce(sum(returned_units), 0)::BIGINT AS units_returned,
       coalesce(sum(sold_amount), 0) AS pesos_sold,
       coalesce(sum(returned_amount), 0) AS pesos_returned,
       100 * units_returned / nullif(units_sold, 0) AS unit_pct,
       100 * pesos_returned / nullif(pesos_sold, 0) AS peso_pct
FROM sales_with_product
GROUP BY short_name, week
