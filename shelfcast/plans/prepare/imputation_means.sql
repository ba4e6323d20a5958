-- The mean weight of each group when its imputation stage starts.
-- uses: enriched_sales, weights_filled_by_name
SELECT 'by_name' AS stage, short_name AS group_value, count(weight) AS n_known,
       count(*) - count(weight) AS n_missing, round_even(avg(weight) * 10, 0) / 10 AS fill_weight
FROM enriched_sales
GROUP BY short_name
UNION ALL
SELECT 'by_type', client_type, count(weight), count(*) - count(weight),
       round_even(sum(tenths) / (10 * count(tenths)) * 10, 0) / 10
FROM weights_filled_by_name
GROUP BY client_type
