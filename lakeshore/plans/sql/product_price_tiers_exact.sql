-- The catalogue of the latest load date with tiers from exact cut points.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM catalog_products
),
p AS (SELECT * FROM catalog_products WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
m AS (
    SELECT product_id,
           CAST(sum(TRY_CAST(trim(price) AS DECIMAL(18, 2))) AS DOUBLE) / count(TRY_CAST(trim(price) AS DECIMAL(18, 2))) AS v
    FROM l GROUP BY product_id
),
r AS (SELECT v, row_number() OVER (ORDER BY v) AS rk, count(*) OVER () AS n FROM m WHERE v IS NOT NULL),
cuts AS (
    SELECT (SELECT v FROM r WHERE rk = CAST(ceil(0.33 * n) AS BIGINT)) AS q1,
           (SELECT v FROM r WHERE rk = CAST(ceil(0.66 * n) AS BIGINT)) AS q2
)
SELECT p.product_id, p.product_category_name,
       CAST(p.product_name_lenght AS INT) AS product_name_lenght,
       CAST(p.product_description_lenght AS INT) AS product_description_lenght,
       CAST(p.product_photos_qty AS INT) AS product_photos_qty,
       CAST(p.product_weight_g AS INT) AS product_weight_g,
       CAST(p.product_length_cm AS INT) AS product_length_cm,
       CAST(p.product_height_cm AS INT) AS product_height_cm,
       CASE WHEN m.product_id IS NULL OR cuts.q1 IS NULL THEN NULL
            WHEN m.v <= cuts.q1 THEN 'baixo'
            WHEN m.v <= cuts.q2 THEN 'medio'
            ELSE 'alto' END AS price_category,
       strftime((SELECT d FROM ref), '%Y') AS "YEAR",
       strftime((SELECT d FROM ref), '%m') AS "MONTH",
       strftime((SELECT d FROM ref), '%d') AS "DAY"
FROM p CROSS JOIN cuts LEFT JOIN m ON m.product_id = p.product_id
