-- The three highest-revenue categories per buyer state, latest load date.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
o AS (SELECT * FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
p AS (SELECT * FROM catalog_products WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
b AS (SELECT * FROM buyers WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
c AS (
    SELECT b.customer_state AS sales_state, p.product_category_name AS sales_product_category,
           CAST(sum(TRY_CAST(trim(l.price) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS sales_total
    FROM o
    LEFT JOIN l ON l.order_id = o.order_id
    LEFT JOIN p ON p.product_id = l.product_id
    LEFT JOIN b ON b.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
    GROUP BY 1, 2
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY sales_state ORDER BY sales_total DESC, sales_product_category ASC NULLS LAST) AS rk
    FROM c WHERE sales_total IS NOT NULL
)
SELECT sales_state, CAST(rk AS INT) AS rank, sales_product_category, sales_total FROM r WHERE rk <= 3
