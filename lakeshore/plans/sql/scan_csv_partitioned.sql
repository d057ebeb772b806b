-- The latest order-line date as landed: every column as text, padded date parts.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
)
SELECT order_id, CAST(order_item_id AS VARCHAR) AS order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       strftime((SELECT d FROM ref), '%Y') AS "YEAR", strftime((SELECT d FROM ref), '%m') AS "MONTH", strftime((SELECT d FROM ref), '%d') AS "DAY"
FROM order_lines
WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)
