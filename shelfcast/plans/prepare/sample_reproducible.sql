-- The one sale in 74 with the lowest lots.
-- uses: sales_without_nans
SELECT *
FROM sales_without_nans
QUALIFY row_number() OVER (ORDER BY md5('42:' || row_id), row_id) <= ceil(count(*) OVER () / 74)
