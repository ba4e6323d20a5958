-- Demand per week and channel in the delivered sales files.
-- uses: sales_csv_load
SELECT week, channel_id, count(*) AS n_rows, sum(demand)::BIGINT AS total_demand
FROM sales_csv_load
GROUP BY week, channel_id
