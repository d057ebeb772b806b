-- References of the latest load date with no matching buyer, product, seller or order.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
o AS (SELECT * FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
p AS (SELECT * FROM catalog_products WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
b AS (SELECT * FROM buyers WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
m AS (SELECT * FROM merchants WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref))
SELECT 'order_customer' AS check_name, customer_id AS key_value, count(*) AS "references"
FROM o WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.customer_id = o.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'line_product', product_id, count(*) FROM l WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.product_id = l.product_id) GROUP BY product_id
UNION ALL
SELECT 'line_seller', seller_id, count(*) FROM l WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.seller_id = l.seller_id) GROUP BY seller_id
UNION ALL
SELECT 'line_order', order_id, count(*) FROM l WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = l.order_id) GROUP BY order_id
