-- The 15 short product names with the most demand.
-- uses: sales_with_product
SELECT row_number() OVER (ORDER BY sum(demand) DESC NULLS LAST, short_name)::INTEGER AS rank_no,
       short_name, sum(demand)::BIGINT AS total_demand,
       100 * sum(demand) / nullif(sum(sum(demand)) OVER (), 0) AS pct
FROM sales_with_product
GROUP BY short_name
QUALIFY rank_no <= 15
