-- The latest load date of order payments, typed for the raw layer.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM order_payments
)
SELECT order_id, CAST(payment_sequential AS INT) AS payment_sequential, payment_type,
       CAST(payment_installments AS INT) AS payment_installments,
       TRY_CAST(trim(payment_value) AS DECIMAL(18, 2)) AS payment_value,
       strftime((SELECT d FROM ref), '%Y') AS "YEAR", strftime((SELECT d FROM ref), '%m') AS "MONTH", strftime((SELECT d FROM ref), '%d') AS "DAY"
FROM order_payments
WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)
