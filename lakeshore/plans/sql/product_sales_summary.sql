-- Per catalogued product of the latest load date: units, mean price, delivered revenue, exact tier.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM catalog_products
),
p AS (SELECT * FROM catalog_products WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
o AS (SELECT * FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
m AS (
    SELECT product_id, count(*) AS units,
           CAST(sum(TRY_CAST(trim(price) AS DECIMAL(18, 2))) AS DOUBLE) / count(TRY_CAST(trim(price) AS DECIMAL(18, 2))) AS v
    FROM l GROUP BY product_id
),
r AS (SELECT v, row_number() OVER (ORDER BY v) AS rk, count(*) OVER () AS n FROM m WHERE v IS NOT NULL),
cuts AS (
    SELECT (SELECT v FROM r WHERE rk = CAST(ceil(0.33 * n) AS BIGINT)) AS q1,
           (SELECT v FROM r WHERE rk = CAST(ceil(0.66 * n) AS BIGINT)) AS q2
),
delivered AS (
    SELECT l.product_id, sum(TRY_CAST(trim(l.price) AS DECIMAL(18, 2))) AS t
    FROM l JOIN o ON o.order_id = l.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY l.product_id
)
SELECT c.product_id, coalesce(m.units, 0) AS units, m.v AS avg_price,
       CAST(delivered.t AS DECIMAL(18, 2)) AS delivered_total,
       CASE WHEN m.product_id IS NULL OR cuts.q1 IS NULL THEN NULL
            WHEN m.v <= cuts.q1 THEN 'baixo'
            WHEN m.v <= cuts.q2 THEN 'medio'
            ELSE 'alto' END AS price_category
FROM (SELECT DISTINCT product_id FROM p) c
CROSS JOIN cuts
LEFT JOIN m ON m.product_id = c.product_id
LEFT JOIN delivered ON delivered.product_id = c.product_id
