-- The latest load date of buyers for the raw layer, every column kept as text.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM buyers
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       strftime((SELECT d FROM ref), '%Y') AS "YEAR", strftime((SELECT d FROM ref), '%m') AS "MONTH", strftime((SELECT d FROM ref), '%d') AS "DAY"
FROM buyers
WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)
