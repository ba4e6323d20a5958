-- The sorted code of every category value that has sales.
-- uses: enriched_sales
SELECT 'week' AS feature, week::VARCHAR AS level_text,
       row_number() OVER (ORDER BY week)::INTEGER AS code, count(*) AS n_rows
FROM enriched_sales WHERE week IS NOT NULL GROUP BY week
UNION ALL
SELECT 'short_name', short_name, row_number() OVER (ORDER BY short_name)::INTEGER, count(*)
FROM enriched_sales WHERE short_name IS NOT NULL GROUP BY short_name
UNION ALL
SELECT 'client_type', client_type, row_number() OVER (ORDER BY client_type)::INTEGER, count(*)
FROM enriched_sales WHERE client_type IS NOT NULL GROUP BY client_type
UNION ALL
SELECT 'state', state, row_number() OVER (ORDER BY state)::INTEGER, count(*)
FROM enriched_sales WHERE state IS NOT NULL GROUP BY state
