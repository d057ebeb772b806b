-- Delivered revenue, distinct orders and priced items per person, latest load date.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
o AS (SELECT * FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
b AS (SELECT * FROM buyers WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref))
SELECT b.customer_unique_id,
       count(DISTINCT o.order_id) AS orders,
       count(TRY_CAST(trim(l.price) AS DECIMAL(18, 2))) AS items_sold,
       CAST(sum(TRY_CAST(trim(l.price) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS sales_total
FROM o
LEFT JOIN l ON l.order_id = o.order_id
LEFT JOIN b ON b.customer_id = o.customer_id
WHERE o.order_status = 'delivered'
GROUP BY b.customer_unique_id
