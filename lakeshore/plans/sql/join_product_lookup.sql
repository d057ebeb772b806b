-- Order lines of the latest load date with their product category.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM order_lines
),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
p AS (SELECT * FROM catalog_products WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref))
SELECT l.order_id, CAST(l.order_item_id AS INT) AS order_item_id, l.product_id, p.product_category_name,
       TRY_CAST(trim(l.price) AS DECIMAL(18, 2)) AS price
FROM l LEFT JOIN p ON p.product_id = l.product_id
