-- The error left when every sale is predicted by the mean of the sales with its features.
-- uses: training_table
WITH compared AS (
    SELECT demand, features, avg(demand) OVER () AS overall,
           avg(demand) OVER (PARTITION BY features) AS alike
    FROM (SELECT demand, {'week': week, 'name': short_name, 'type': client_type, 'pieces': pieces,
                          'weight': weight, 'per_piece': weight_per_piece, 'state': state} AS features
          FROM training_table
          WHERE demand IS NOT NULL)
)
SELECT count(*) AS n_rows, count(DISTINCT features) AS n_groups, sum((demand - overall) ^ 2) AS tss,
       sum((demand - alike) ^ 2) AS floor_rss, sqrt(floor_rss / n_rows) AS floor_rmse,
       1 - floor_rss / nullif(tss, 0) AS best_r2
FROM compared
