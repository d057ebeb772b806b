-- Each catalogue row of the latest load date with its product's mean sold price.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM catalog_products
),
p AS (SELECT * FROM catalog_products WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
m AS (
    SELECT product_id,
           CAST(sum(TRY_CAST(trim(price) AS DECIMAL(18, 2))) AS DOUBLE) / count(TRY_CAST(trim(price) AS DECIMAL(18, 2))) AS avg_price
    FROM l GROUP BY product_id
)
SELECT p.product_id, p.product_category_name, m.avg_price
FROM p LEFT JOIN m ON m.product_id = p.product_id
