-- Delivered orders, mean days from purchase to delivery and share delivered late, per buyer state and purchase month.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
o AS (SELECT * FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
b AS (SELECT * FROM buyers WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
per_order AS (
    SELECT order_id, customer_id,
           min(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS purchased,
           max(CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END) AS delivered,
           max(CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END) AS estimated
    FROM o WHERE order_status = 'delivered'
    GROUP BY order_id, customer_id
)
SELECT b.customer_state, CAST(date_trunc('month', purchased) AS DATE) AS purchase_month,
       count(DISTINCT per_order.order_id) AS delivered_orders,
       avg(CASE WHEN purchased IS NOT NULL AND delivered IS NOT NULL THEN date_diff('second', purchased, delivered) / 86400.0 END) AS avg_delivery_days,
       CASE WHEN count(CASE WHEN delivered IS NOT NULL AND estimated IS NOT NULL THEN 1 END) > 0
            THEN count(CASE WHEN delivered IS NOT NULL AND estimated IS NOT NULL AND delivered > estimated THEN 1 END)
                 / count(CASE WHEN delivered IS NOT NULL AND estimated IS NOT NULL THEN 1 END) END AS late_share
FROM per_order LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM b) AS b ON b.customer_id = per_order.customer_id
GROUP BY 1, 2
