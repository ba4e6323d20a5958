-- Rows, ids and names in the client list before and after deduplication; null counts as a value.
-- uses: client_dimension
WITH stages AS (
    SELECT 'before' AS stage, count(*) AS n_rows, count(DISTINCT [client_id]) AS n_ids,
           count(DISTINCT [client_name]) AS n_names
    FROM client_list
    UNION ALL
    SELECT 'after', count(*), count(DISTINCT [client_id]), count(DISTINCT [client_name])
    FROM client_dimension
)
SELECT *, n_rows - n_ids AS surplus_rows FROM stages
