-- Catalogued products of the latest load date that no order line names.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM catalog_products
),
p AS (SELECT * FROM catalog_products WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref))
SELECT product_id,
       CASE WHEN count(product_category_name) = count(*) AND min(product_category_name) = max(product_category_name)
            THEN min(product_category_name) END AS product_category_name
FROM p WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.product_id = p.product_id)
GROUP BY product_id
