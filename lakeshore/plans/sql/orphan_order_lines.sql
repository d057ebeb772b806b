-- Order ids of the latest line snapshot missing from the orders snapshot of the same date.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
o AS (SELECT * FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref))
SELECT order_id, count(*) AS lines, CAST(sum(TRY_CAST(trim(price) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS priced_total
FROM l WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = l.order_id)
GROUP BY order_id
