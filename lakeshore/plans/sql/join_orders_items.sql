-- Delivered orders of the latest load date left-joined to their order lines.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
o AS (SELECT * FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref))
SELECT o.order_id, o.customer_id, CAST(l.order_item_id AS INT) AS order_item_id, l.product_id,
       TRY_CAST(trim(l.price) AS DECIMAL(18, 2)) AS price
FROM o LEFT JOIN l ON l.order_id = o.order_id
WHERE o.order_status = 'delivered'
