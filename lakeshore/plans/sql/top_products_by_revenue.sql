-- The hundred products with the highest delivered revenue, latest load date.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
o AS (SELECT * FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
p AS (SELECT * FROM catalog_products WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
rev AS (
    SELECT l.product_id, sum(TRY_CAST(trim(l.price) AS DECIMAL(18, 2))) AS revenue,
           count(TRY_CAST(trim(l.price) AS DECIMAL(18, 2))) AS items_sold
    FROM o JOIN l ON l.order_id = o.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY l.product_id
    HAVING sum(TRY_CAST(trim(l.price) AS DECIMAL(18, 2))) IS NOT NULL
),
cat AS (
    SELECT product_id,
           CASE WHEN count(product_category_name) = count(*) AND min(product_category_name) = max(product_category_name)
                THEN min(product_category_name) END AS product_category_name
    FROM p GROUP BY product_id
),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id ASC) AS rk FROM rev)
SELECT CAST(rk AS INT) AS rank, ranked.product_id, cat.product_category_name,
       CAST(revenue AS DECIMAL(18, 2)) AS sales_total, items_sold
FROM ranked LEFT JOIN cat ON cat.product_id = ranked.product_id
WHERE rk <= 100
