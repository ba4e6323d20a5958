-- Each short product name's share of demand in the working sample and in the full history.
-- uses: sales_with_product, sample_reproducible
WITH names AS (
    SELECT short_name, count(w.row_id) AS n_sampled, coalesce(sum(w.demand), 0) AS sampled,
           coalesce(sum(s.demand), 0) AS total
    FROM sales_with_product s LEFT JOIN sample_reproducible w ON s.row_id = w.row_id
    GROUP BY short_name
)
SELECT short_name, n_sampled, 100 * sampled / nullif(sum(sampled) OVER (), 0) AS sample_pct,
       100 * total / nullif(sum(total) OVER (), 0) AS full_pct
FROM names
