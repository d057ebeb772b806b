-- Every sold product of the latest order-line date labelled by the exact 0.33 / 0.66 cut points.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM order_lines
),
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
SELECT m.product_id, m.v AS avg_price,
       CASE WHEN cuts.q1 IS NULL THEN NULL WHEN m.v <= cuts.q1 THEN 'baixo' WHEN m.v <= cuts.q2 THEN 'medio' ELSE 'alto' END AS price_category
FROM m CROSS JOIN cuts
