-- Each product's demand quantiles.
SELECT product_id, count(*) AS n_rows, quantile_disc(demand, 0.5) AS p50,
       quantile_disc(demand, 0.9) AS p90, quantile_disc(demand, 0.99) AS p99
FROM weekly_sales
WHERE demand IS NOT NULL
GROUP BY product_id
