-- Per week, how the recorded demand compares with units sold minus units returned.
SELECT week,
       CASE WHEN derived IS NULL OR demand IS NULL THEN 'unknown'
            WHEN derived = demand THEN 'equal'
            WHEN derived < 0 AND demand = 0 THEN 'floored'
            ELSE 'different' END AS outcome,
       count(*) AS n_rows, sum(demand)::BIGINT AS recorded_total, sum(derived)::BIGINT AS derived_total
FROM (SELECT *, sold_units::BIGINT - returned_units AS derived FROM weekly_sales)
GROUP BY week, outcome
