-- Type-2 history of each order's status over every load date.
WITH daily AS (
    SELECT order_id, make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) AS d, min(order_status) AS s
    FROM shop_orders GROUP BY 1, 2
),
marked AS (
    SELECT *, lag(s) OVER (PARTITION BY order_id ORDER BY d) AS prev, row_number() OVER (PARTITION BY order_id ORDER BY d) AS rn
    FROM daily WHERE d IS NOT NULL
),
starts AS (SELECT order_id, s, d FROM marked WHERE rn = 1 OR s IS DISTINCT FROM prev)
SELECT order_id, s AS order_status, d AS valid_from,
       lead(d) OVER (PARTITION BY order_id ORDER BY d) AS valid_to,
       lead(d) OVER (PARTITION BY order_id ORDER BY d) IS NULL AS is_current
FROM starts
