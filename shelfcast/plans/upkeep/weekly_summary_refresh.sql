-- Demand per week and product in the corrected history.
-- uses: sales_feed_merge
SELECT week, product_id, count(*) AS n_rows, sum(demand)::BIGINT AS total_demand,
       avg(demand) AS mean_demand
FROM sales_feed_merge
GROUP BY week, product_id
