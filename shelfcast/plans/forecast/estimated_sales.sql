-- The sales that have a demand and a finite estimate.
SELECT *, (demand - estimate) ^ 2 AS squared_residual
FROM weekly_sales JOIN staff_estimates USING (row_id)
WHERE demand IS NOT NULL AND isfinite(estimate)
