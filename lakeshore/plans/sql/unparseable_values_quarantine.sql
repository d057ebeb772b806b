-- Money and timestamp text of the latest load date that is not NULL but fails typing.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
o AS (SELECT * FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
pay AS (SELECT * FROM order_payments WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
cells AS (
    SELECT 'shop_orders' AS table_name, c.column_name, o.order_id AS row_key, c.raw_value, 'timestamp' AS kind
    FROM o, (SELECT UNNEST([
        {'column_name': 'order_purchase_timestamp', 'raw_value': o.order_purchase_timestamp},
        {'column_name': 'order_approved_at', 'raw_value': o.order_approved_at},
        {'column_name': 'order_delivered_carrier_date', 'raw_value': o.order_delivered_carrier_date},
        {'column_name': 'order_delivered_customer_date', 'raw_value': o.order_delivered_customer_date},
        {'column_name': 'order_estimated_delivery_date', 'raw_value': o.order_estimated_delivery_date}
    ], recursive := true)) c
    UNION ALL
    SELECT 'order_lines', 'shipping_limit_date', order_id || '|' || CAST(order_item_id AS VARCHAR), shipping_limit_date, 'timestamp' FROM l
    UNION ALL
    SELECT 'order_lines', 'price', order_id || '|' || CAST(order_item_id AS VARCHAR), price, 'money' FROM l
    UNION ALL
    SELECT 'order_lines', 'freight_value', order_id || '|' || CAST(order_item_id AS VARCHAR), freight_value, 'money' FROM l
    UNION ALL
    SELECT 'order_payments', 'payment_value', order_id || '|' || CAST(payment_sequential AS VARCHAR), payment_value, 'money' FROM pay
)
SELECT table_name, column_name, row_key, raw_value
FROM cells
WHERE raw_value IS NOT NULL
  AND CASE kind
        WHEN 'money' THEN TRY_CAST(trim(raw_value) AS DECIMAL(18, 2)) IS NULL
        ELSE NOT regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             OR try_strptime(raw_value, '%Y-%m-%d %H:%M:%S') IS NULL
      END
