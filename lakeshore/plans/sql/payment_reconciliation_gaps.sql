-- Orders of the latest load date whose payments differ from items plus freight by more than a cent.
-- Exact repeats count once; orders with an amount that is missing or unreadable are left out.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
o AS (SELECT * FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT DISTINCT * EXCLUDE ("YEAR", "MONTH", "DAY") FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
pay AS (SELECT DISTINCT * EXCLUDE ("YEAR", "MONTH", "DAY") FROM order_payments WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
os AS (
    SELECT order_id,
           CASE WHEN count(order_status) = count(*) AND min(order_status) = max(order_status) THEN min(order_status) END AS order_status
    FROM o GROUP BY order_id
),
ls AS (
    SELECT order_id, sum(TRY_CAST(trim(price) AS DECIMAL(18, 2))) AS i, sum(TRY_CAST(trim(freight_value) AS DECIMAL(18, 2))) AS f
    FROM l GROUP BY order_id
),
ps AS (SELECT order_id, sum(TRY_CAST(trim(payment_value) AS DECIMAL(18, 2))) AS t FROM pay GROUP BY order_id),
t AS (
    SELECT os.order_id, os.order_status, CAST(ls.i AS DECIMAL(18, 2)) AS items_total, CAST(ls.f AS DECIMAL(18, 2)) AS freight_total,
           CAST(ps.t AS DECIMAL(18, 2)) AS payments_total
    FROM os LEFT JOIN ls ON ls.order_id = os.order_id LEFT JOIN ps ON ps.order_id = os.order_id
)
SELECT order_id, order_status, items_total, freight_total, payments_total,
       CAST(coalesce(payments_total, 0) - (coalesce(items_total, 0) + coalesce(freight_total, 0)) AS DECIMAL(18, 2)) AS gap
FROM t
WHERE abs(coalesce(payments_total, 0) - (coalesce(items_total, 0) + coalesce(freight_total, 0))) > 0.01
  AND NOT EXISTS (
      SELECT 1 FROM l
      WHERE l.order_id = t.order_id AND (TRY_CAST(trim(price) AS DECIMAL(18, 2)) IS NULL OR TRY_CAST(trim(freight_value) AS DECIMAL(18, 2)) IS NULL)
  )
  AND NOT EXISTS (SELECT 1 FROM pay WHERE pay.order_id = t.order_id AND TRY_CAST(trim(payment_value) AS DECIMAL(18, 2)) IS NULL)
