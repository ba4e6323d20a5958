-- Enriched sales after the first imputation stage. Weights are also given in whole tenths.
-- uses: enriched_sales
WITH filled AS (
    SELECT * REPLACE (coalesce(pieces, 1) AS pieces),
           round_even(coalesce(weight, avg(weight) OVER (PARTITION BY short_name)) * 10, 0) AS tenths
    FROM enriched_sales
)
SELECT * REPLACE (
    tenths / 10 AS weight,
    round_even(tenths / 10 / nullif(pieces, 0) * 10, 0) / 10 AS weight_per_piece)
FROM filled
