-- Lines, priced lines and exact mean price per product id of the latest order-line load date.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM order_lines
),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref))
SELECT product_id, count(*) AS lines,
       count(TRY_CAST(trim(price) AS DECIMAL(18, 2))) AS priced_lines,
       CAST(sum(TRY_CAST(trim(price) AS DECIMAL(18, 2))) AS DOUBLE) / count(TRY_CAST(trim(price) AS DECIMAL(18, 2))) AS avg_price
FROM l GROUP BY product_id
