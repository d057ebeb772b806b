-- Keys on two or more rows of a source table's latest snapshot, with copies and distinct versions.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
snap_o AS (SELECT * EXCLUDE ("YEAR", "MONTH", "DAY") FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
snap_l AS (SELECT * EXCLUDE ("YEAR", "MONTH", "DAY") FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
snap_p AS (SELECT * EXCLUDE ("YEAR", "MONTH", "DAY") FROM catalog_products WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
snap_b AS (SELECT * EXCLUDE ("YEAR", "MONTH", "DAY") FROM buyers WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
snap_m AS (SELECT * EXCLUDE ("YEAR", "MONTH", "DAY") FROM merchants WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
snap_pay AS (SELECT * EXCLUDE ("YEAR", "MONTH", "DAY") FROM order_payments WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
v AS (
    SELECT 'shop_orders' AS table_name, order_id AS key_value, snap_o AS full_row, count(*) AS n FROM snap_o GROUP BY 1, 2, 3
    UNION ALL SELECT 'order_lines', order_id || '|' || CAST(order_item_id AS VARCHAR), snap_l, count(*) FROM snap_l GROUP BY 1, 2, 3
    UNION ALL SELECT 'catalog_products', product_id, snap_p, count(*) FROM snap_p GROUP BY 1, 2, 3
    UNION ALL SELECT 'buyers', customer_id, snap_b, count(*) FROM snap_b GROUP BY 1, 2, 3
    UNION ALL SELECT 'merchants', seller_id, snap_m, count(*) FROM snap_m GROUP BY 1, 2, 3
    UNION ALL SELECT 'order_payments', order_id || '|' || CAST(payment_sequential AS VARCHAR), snap_pay, count(*) FROM snap_pay GROUP BY 1, 2, 3
)
SELECT table_name, key_value, sum(n) AS copies, count(*) AS distinct_versions
FROM v GROUP BY table_name, key_value HAVING sum(n) >= 2
