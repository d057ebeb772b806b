-- Every (customer id, state) pair recorded on any load date, with first and last date and rows.
WITH dated AS (
    SELECT customer_id, customer_state, make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) AS d FROM buyers
)
SELECT customer_id, customer_state, min(d) AS first_seen, max(d) AS last_seen, count(*) AS rows
FROM dated WHERE d IS NOT NULL GROUP BY customer_id, customer_state
