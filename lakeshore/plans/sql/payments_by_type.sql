-- Payment count, distinct orders, value and mean installments per payment type, latest load date.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM order_payments
),
pay AS (SELECT * FROM order_payments WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref))
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(TRY_CAST(trim(payment_value) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS value_total,
       avg(CAST(payment_installments AS DOUBLE)) AS avg_installments
FROM pay GROUP BY payment_type
