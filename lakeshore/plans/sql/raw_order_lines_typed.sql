-- The latest load date of order lines, typed for the raw layer.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM order_lines
)
SELECT order_id, CAST(order_item_id AS INT) AS order_item_id, product_id, seller_id,
       CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date,
       TRY_CAST(trim(price) AS DECIMAL(18, 2)) AS price,
       TRY_CAST(trim(freight_value) AS DECIMAL(18, 2)) AS freight_value,
       strftime((SELECT d FROM ref), '%Y') AS "YEAR", strftime((SELECT d FROM ref), '%m') AS "MONTH", strftime((SELECT d FROM ref), '%d') AS "DAY"
FROM order_lines
WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)
