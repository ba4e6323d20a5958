-- The demand of each client type for the leading brand.
-- uses: brand_sales
SELECT row_number() OVER (ORDER BY sum(demand) DESC NULLS LAST, client_type)::INTEGER AS rank_no,
       client_type, sum(demand)::BIGINT AS total_demand,
       100 * sum(demand) / nullif(sum(sum(demand)) OVER (), 0) AS pct
FROM brand_sales
GROUP BY client_type
