-- Current-state orders: each id's row on its latest load date, the first by column values (NULL last) on ties.
WITH dated AS (
    SELECT * EXCLUDE ("YEAR", "MONTH", "DAY"), make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) AS last_load_date
    FROM shop_orders
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY last_load_date DESC, customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
                 order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST,
                 order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST,
                 order_estimated_delivery_date ASC NULLS LAST
    ) AS rn
    FROM dated WHERE last_load_date IS NOT NULL
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date, last_load_date
FROM ranked WHERE rn = 1
