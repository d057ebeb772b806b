-- Delivered revenue per buyer state for every load date of shop_orders, each date on its own snapshots.
WITH o AS (SELECT *, make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) AS load_date FROM shop_orders),
l AS (SELECT *, make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) AS load_date FROM order_lines),
b AS (SELECT *, make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) AS load_date FROM buyers),
dates AS (SELECT DISTINCT load_date FROM o WHERE load_date IS NOT NULL)
SELECT o.load_date, b.customer_state AS sales_customer_state,
       CAST(sum(TRY_CAST(trim(l.price) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS sales_total
FROM o
LEFT JOIN l ON l.order_id = o.order_id AND l.load_date = o.load_date
LEFT JOIN b ON b.customer_id = o.customer_id AND b.load_date = o.load_date
WHERE o.order_status = 'delivered' AND o.load_date IS NOT NULL
GROUP BY o.load_date, b.customer_state
