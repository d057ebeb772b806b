-- Orders whose set of distinct rows differs between the two latest load dates of shop_orders.
WITH dated AS (
    SELECT * EXCLUDE ("YEAR", "MONTH", "DAY"), make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) AS d FROM shop_orders
),
days AS (SELECT d, row_number() OVER (ORDER BY d DESC) AS k FROM (SELECT DISTINCT d FROM dated WHERE d IS NOT NULL)),
old_rows AS (SELECT DISTINCT * EXCLUDE (d) FROM dated WHERE d = (SELECT d FROM days WHERE k = 2)),
new_rows AS (SELECT DISTINCT * EXCLUDE (d) FROM dated WHERE d = (SELECT d FROM days WHERE k = 1)),
ids AS (SELECT order_id FROM old_rows UNION SELECT order_id FROM new_rows),
old_only AS (SELECT * FROM old_rows EXCEPT SELECT * FROM new_rows),
new_only AS (SELECT * FROM new_rows EXCEPT SELECT * FROM old_rows),
changed AS (SELECT order_id FROM old_only UNION SELECT order_id FROM new_only),
old_status AS (
    SELECT order_id, CASE WHEN count(DISTINCT coalesce(order_status, chr(0) || 'null')) = 1 THEN min(order_status) END AS s
    FROM old_rows GROUP BY order_id
),
new_status AS (
    SELECT order_id, CASE WHEN count(DISTINCT coalesce(order_status, chr(0) || 'null')) = 1 THEN min(order_status) END AS s
    FROM new_rows GROUP BY order_id
)
SELECT c.order_id,
       CASE WHEN o.order_id IS NULL THEN 'inserted' WHEN n.order_id IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
       o.s AS old_status, n.s AS new_status
FROM changed c
LEFT JOIN old_status o ON o.order_id = c.order_id
LEFT JOIN new_status n ON n.order_id = c.order_id
