-- How well the estimates fit demand.
-- uses: estimated_sales
SELECT count(*) AS n_rows, avg(demand) AS mean_demand, sum((demand - overall) ^ 2) AS tss,
       sum(squared_residual) AS rss, 1 - rss / nullif(tss, 0) AS r2, sqrt(rss / n_rows) AS rmse
FROM (SELECT *, avg(demand) OVER () AS overall FROM estimated_sales)
