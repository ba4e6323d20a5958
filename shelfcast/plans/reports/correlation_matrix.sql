-- The Pearson correlations of pack sizes and demand over the complete training rows.
-- uses: training_table
WITH complete AS (
    SELECT [pieces, weight, weight_per_piece, demand] AS v
    FROM training_table
    WHERE pieces + weight + weight_per_piece + demand IS NOT NULL
),
names (place, name) AS (VALUES (1, 'pieces'), (2, 'weight'), (3, 'weight_per_piece'), (4, 'demand'))
SELECT x.name AS x_name, y.name AS y_name,
       if(x.name = y.name, 1,
          (SELECT nullif(corr(v[x.place], v[y.place]), 'NaN'::DOUBLE) FROM complete)) AS correlation,
       (SELECT count(*) FROM complete) AS n_rows
FROM names x, names y
