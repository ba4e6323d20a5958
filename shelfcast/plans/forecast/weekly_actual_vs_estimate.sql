-- Mean demand and mean rounded estimate per week.
-- uses: estimated_sales
SELECT week, count(*) AS n_rows, avg(demand) AS mean_demand,
       avg(round_even(estimate * 10, 0) / 10) AS mean_prediction
FROM estimated_sales
GROUP BY week
