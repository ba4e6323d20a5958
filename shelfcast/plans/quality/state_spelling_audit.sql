-- The spellings of states that differ only in case or white space, and their sales.
WITH spellings AS (
    SELECT state, count(DISTINCT [d.depot_id]) AS n_depots, count(row_id) AS n_sales,
           coalesce(sum(demand), 0)::BIGINT AS total_demand
    FROM (SELECT DISTINCT depot_id, state FROM depots WHERE state IS NOT NULL) d
    LEFT JOIN weekly_sales s ON s.depot_id IS NOT DISTINCT FROM d.depot_id
    GROUP BY state
)
SELECT first_value(state) OVER (alike ORDER BY n_depots DESC, state) AS usual_spelling, *
FROM spellings
WINDOW alike AS (PARTITION BY lower(regexp_replace(state, '[ \t\r\n]+', '', 'g')))
QUALIFY count(*) OVER alike > 1
