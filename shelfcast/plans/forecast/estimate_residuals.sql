-- Every sale beside its estimate, if it has a finite one.
SELECT s.row_id, week, demand, round_even(estimate * 10, 0) / 10 AS prediction,
       demand - estimate AS residual, residual * residual AS squared_residual
FROM weekly_sales s
LEFT JOIN staff_estimates e ON s.row_id = e.row_id AND isfinite(estimate)
