-- All short product names in order of mean demand per sale.
-- uses: sales_with_product
SELECT row_number() OVER (ORDER BY sum(demand) / count(demand), short_name)::INTEGER AS level_no,
       short_name, count(*) AS n_rows, avg(demand) AS mean_demand
FROM sales_with_product
GROUP BY short_name
