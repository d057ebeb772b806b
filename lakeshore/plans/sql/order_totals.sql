-- Per order of the latest load date: agreed status, units, item, freight and payment totals.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
o AS (SELECT * FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
pay AS (SELECT * FROM order_payments WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
os AS (
    SELECT order_id,
           CASE WHEN count(order_status) = count(*) AND min(order_status) = max(order_status) THEN min(order_status) END AS order_status
    FROM o GROUP BY order_id
),
ls AS (
    SELECT order_id, count(*) AS units, sum(TRY_CAST(trim(price) AS DECIMAL(18, 2))) AS i,
           sum(TRY_CAST(trim(freight_value) AS DECIMAL(18, 2))) AS f
    FROM l GROUP BY order_id
),
ps AS (SELECT order_id, sum(TRY_CAST(trim(payment_value) AS DECIMAL(18, 2))) AS t FROM pay GROUP BY order_id)
SELECT os.order_id, os.order_status, coalesce(ls.units, 0) AS units,
       CAST(ls.i AS DECIMAL(18, 2)) AS items_total, CAST(ls.f AS DECIMAL(18, 2)) AS freight_total,
       CAST(ps.t AS DECIMAL(18, 2)) AS payments_total
FROM os LEFT JOIN ls ON ls.order_id = os.order_id LEFT JOIN ps ON ps.order_id = os.order_id
