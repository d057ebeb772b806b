-- Each order load date taken as a run's report date: run date, reference date and its padded parts.
WITH runs AS (
    SELECT DISTINCT make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) + INTERVAL 1 DAY AS run_date
    FROM shop_orders
)
SELECT CAST(run_date AS DATE) AS run_date, CAST(run_date - INTERVAL 1 DAY AS DATE) AS ref_date,
       strftime(run_date - INTERVAL 1 DAY, '%Y') AS "YEAR", strftime(run_date - INTERVAL 1 DAY, '%m') AS "MONTH",
       strftime(run_date - INTERVAL 1 DAY, '%d') AS "DAY"
FROM runs WHERE run_date IS NOT NULL
