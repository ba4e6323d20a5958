-- The clients that each draft keyword matches, and those it is among the first to match.
-- uses: rule_keywords, client_dimension
WITH hits AS (
    SELECT rule_no, keyword, row_id, min(rule_no) OVER (PARTITION BY row_id) AS first_rule
    FROM client_dimension JOIN rule_keywords ON contains(client_name, keyword)
)
SELECT rule_no, keyword, count(row_id) AS n_clients, count(*) FILTER (first_rule = rule_no) AS n_first
FROM rule_keywords LEFT JOIN hits USING (rule_no, keyword)
GROUP BY rule_no, keyword
