-- Exact tier cut points: the mean price at ascending ranks ceil(0.33 n) and ceil(0.66 n).
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM order_lines
),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
m AS (
    SELECT CAST(sum(TRY_CAST(trim(price) AS DECIMAL(18, 2))) AS DOUBLE) / count(TRY_CAST(trim(price) AS DECIMAL(18, 2))) AS v
    FROM l GROUP BY product_id
),
r AS (SELECT v, row_number() OVER (ORDER BY v) AS rk, count(*) OVER () AS n FROM m WHERE v IS NOT NULL)
SELECT (SELECT count(*) FROM m WHERE v IS NOT NULL) AS n,
       (SELECT v FROM r WHERE rk = CAST(ceil(0.33 * n) AS BIGINT)) AS q1,
       (SELECT v FROM r WHERE rk = CAST(ceil(0.66 * n) AS BIGINT)) AS q2
