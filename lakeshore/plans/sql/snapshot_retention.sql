-- Landing snapshots kept by a seven-day retention as of the latest order load date.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
dated AS (
    SELECT 'shop_orders' AS table_name, make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) AS d FROM shop_orders
    UNION ALL SELECT 'order_lines', make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) FROM order_lines
    UNION ALL SELECT 'catalog_products', make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) FROM catalog_products
    UNION ALL SELECT 'buyers', make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) FROM buyers
    UNION ALL SELECT 'merchants', make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) FROM merchants
    UNION ALL SELECT 'order_payments', make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) FROM order_payments
)
SELECT table_name, strftime(d, '%Y') AS "YEAR", strftime(d, '%m') AS "MONTH", strftime(d, '%d') AS "DAY", count(*) AS rows
FROM dated WHERE d > (SELECT d FROM ref) - INTERVAL 7 DAY
GROUP BY table_name, d
