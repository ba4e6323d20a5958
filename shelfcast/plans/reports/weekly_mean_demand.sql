-- The mean demand per sale in each week.
SELECT week, count(*) AS n_rows, avg(demand) AS mean_demand,
       CASE WHEN mean_demand BETWEEN 6 AND 8 THEN mean_demand END AS plotted
FROM weekly_sales
GROUP BY week
