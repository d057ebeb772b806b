-- Rows and distinct keys per source table and load date, over every landed date.
WITH dated AS (
    SELECT 'shop_orders' AS table_name, make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) AS load_date, order_id AS k FROM shop_orders
    UNION ALL SELECT 'order_lines', make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)), order_id || '|' || CAST(order_item_id AS VARCHAR) FROM order_lines
    UNION ALL SELECT 'catalog_products', make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)), product_id FROM catalog_products
    UNION ALL SELECT 'buyers', make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)), customer_id FROM buyers
    UNION ALL SELECT 'merchants', make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)), seller_id FROM merchants
    UNION ALL SELECT 'order_payments', make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)), order_id || '|' || CAST(payment_sequential AS VARCHAR) FROM order_payments
)
SELECT table_name, load_date, count(*) AS rows, count(DISTINCT k) AS distinct_keys
FROM dated WHERE load_date IS NOT NULL GROUP BY table_name, load_date
