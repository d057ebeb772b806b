-- The latest load date of the product catalogue, typed for the raw layer.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM catalog_products
)
SELECT product_id, product_category_name,
       CAST(product_name_lenght AS INT) AS product_name_lenght, CAST(product_description_lenght AS INT) AS product_description_lenght,
       CAST(product_photos_qty AS INT) AS product_photos_qty, CAST(product_weight_g AS INT) AS product_weight_g,
       CAST(product_length_cm AS INT) AS product_length_cm, CAST(product_height_cm AS INT) AS product_height_cm,
       CAST(product_width_cm AS INT) AS product_width_cm,
       strftime((SELECT d FROM ref), '%Y') AS "YEAR", strftime((SELECT d FROM ref), '%m') AS "MONTH", strftime((SELECT d FROM ref), '%d') AS "DAY"
FROM catalog_products
WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)
