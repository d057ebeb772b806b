-- Freight beside item revenue per buyer state and product category, latest load date.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
o AS (SELECT * FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
p AS (SELECT * FROM catalog_products WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
b AS (SELECT * FROM buyers WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
g AS (
    SELECT b.customer_state AS sales_state, p.product_category_name AS sales_product_category,
           sum(TRY_CAST(trim(l.freight_value) AS DECIMAL(18, 2))) AS f,
           sum(TRY_CAST(trim(l.price) AS DECIMAL(18, 2))) AS s
    FROM o
    LEFT JOIN l ON l.order_id = o.order_id
    LEFT JOIN p ON p.product_id = l.product_id
    LEFT JOIN b ON b.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
    GROUP BY 1, 2
)
SELECT sales_state, sales_product_category,
       CAST(f AS DECIMAL(18, 2)) AS freight_total,
       CAST(s AS DECIMAL(18, 2)) AS sales_total,
       CASE WHEN f + s <> 0 THEN CAST(f AS DOUBLE) / CAST(f + s AS DOUBLE) END AS freight_share
FROM g
