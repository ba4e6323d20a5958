-- The 15 short product names with the most demand in each state and week.
-- uses: sales_with_product
SELECT state, week,
       row_number() OVER (
           PARTITION BY state, week ORDER BY sum(demand) DESC NULLS LAST, short_name)::INTEGER AS rank_no,
       short_name, sum(demand)::BIGINT AS total_demand,
       100 * sum(demand) / nullif(sum(sum(demand)) OVER (PARTITION BY state, week), 0) AS pct
FROM sales_with_product s
LEFT JOIN depots d ON s.depot_id IS NOT DISTINCT FROM d.depot_id
GROUP BY state, week, short_name
QUALIFY rank_no <= 15
