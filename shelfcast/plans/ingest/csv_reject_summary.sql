-- The lines of each delivered sales file, counted by outcome.
-- uses: validated_sales_lines
SELECT file_name, outcome, count(*) AS n_lines, min(line_id) AS first_line_id,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS pct
FROM validated_sales_lines
GROUP BY file_name, outcome
