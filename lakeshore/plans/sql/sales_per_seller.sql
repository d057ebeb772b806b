-- Delivered revenue and priced items per seller with the seller's state, latest load date.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
o AS (SELECT * FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
m AS (SELECT * FROM merchants WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref))
SELECT l.seller_id, m.seller_state,
       CAST(sum(TRY_CAST(trim(l.price) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS sales_total,
       count(TRY_CAST(trim(l.price) AS DECIMAL(18, 2))) AS items_sold
FROM o
LEFT JOIN l ON l.order_id = o.order_id
LEFT JOIN m ON m.seller_id = l.seller_id
WHERE o.order_status = 'delivered'
GROUP BY l.seller_id, m.seller_state
