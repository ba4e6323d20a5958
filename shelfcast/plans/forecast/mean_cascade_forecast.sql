-- Each request's mean demand in the finest group that has history.
WITH means AS (
    SELECT request_id, week,
           (SELECT avg(demand) FROM weekly_sales s
            WHERE s.client_id IS NOT DISTINCT FROM r.client_id
              AND s.product_id IS NOT DISTINCT FROM r.product_id) AS of_pair,
           (SELECT avg(demand) FROM weekly_sales s
            WHERE s.product_id IS NOT DISTINCT FROM r.product_id) AS of_product,
           (SELECT avg(demand) FROM weekly_sales s
            WHERE s.client_id IS NOT DISTINCT FROM r.client_id) AS of_client
    FROM forecast_requests r
)
SELECT request_id, week,
       coalesce(of_pair, of_product, of_client, (SELECT avg(demand) FROM weekly_sales)) AS prediction,
       CASE WHEN of_pair IS NOT NULL THEN 'pair'
            WHEN of_product IS NOT NULL THEN 'product'
            WHEN of_client IS NOT NULL THEN 'client'
            ELSE 'overall' END AS basis
FROM means
