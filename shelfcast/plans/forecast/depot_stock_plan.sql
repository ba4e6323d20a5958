-- The baseline forecast per week, depot and product, beside the latest week's demand.
-- uses: mean_cascade_forecast
WITH planned AS (
    SELECT r.week, depot_id, product_id, count(*) AS n_requests,
           sum(if(prediction > 0, prediction, 0)) AS planned_units
    FROM forecast_requests r JOIN mean_cascade_forecast USING (request_id)
    GROUP BY r.week, depot_id, product_id
)
SELECT *,
       (SELECT coalesce(sum(demand), 0) FROM weekly_sales s
        WHERE s.week = (SELECT max(week) FROM weekly_sales)
          AND s.depot_id IS NOT DISTINCT FROM p.depot_id
          AND s.product_id IS NOT DISTINCT FROM p.product_id)::BIGINT AS last_week_demand
FROM planned p
