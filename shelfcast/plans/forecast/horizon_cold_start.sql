-- The requests of each week by whether their client, product and pair have any sales.
WITH flagged AS (
    SELECT week,
           EXISTS (FROM weekly_sales s WHERE s.client_id IS NOT DISTINCT FROM r.client_id) AS client_seen,
           EXISTS (FROM weekly_sales s WHERE s.product_id IS NOT DISTINCT FROM r.product_id) AS product_seen,
           EXISTS (FROM weekly_sales s WHERE s.client_id IS NOT DISTINCT FROM r.client_id
                                         AND s.product_id IS NOT DISTINCT FROM r.product_id) AS pair_seen
    FROM forecast_requests r
)
SELECT week, client_seen, product_seen, pair_seen, count(*) AS n_requests,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY week) AS pct
FROM flagged
GROUP BY week, client_seen, product_seen, pair_seen
