-- Tiers with exact cut points computed within each product category, latest load date.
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
members AS (
    SELECT DISTINCT product_id, product_category_name FROM p
    UNION ALL
    SELECT product_id, NULL FROM m WHERE product_id NOT IN (SELECT product_id FROM p)
),
r AS (
    SELECT members.product_category_name AS c, m.v,
           row_number() OVER (PARTITION BY members.product_category_name ORDER BY m.v) AS rk,
           count(*) OVER (PARTITION BY members.product_category_name) AS n
    FROM members JOIN m ON m.product_id = members.product_id
    WHERE m.v IS NOT NULL
),
cuts AS (
    SELECT c, max(CASE WHEN rk = CAST(ceil(0.33 * n) AS BIGINT) THEN v END) AS q1,
              max(CASE WHEN rk = CAST(ceil(0.66 * n) AS BIGINT) THEN v END) AS q2
    FROM r GROUP BY c
)
SELECT p.product_id, p.product_category_name,
       CASE WHEN m.product_id IS NULL THEN NULL
            WHEN m.v <= cuts.q1 THEN 'baixo'
            WHEN m.v <= cuts.q2 THEN 'medio'
            ELSE 'alto' END AS price_category
FROM p
LEFT JOIN m ON m.product_id = p.product_id
LEFT JOIN cuts ON cuts.c IS NOT DISTINCT FROM p.product_category_name
