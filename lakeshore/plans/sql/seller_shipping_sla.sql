-- Per seller of the latest load date: lines, lines whose order reached the carrier, and lines handed over late.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
o AS (SELECT * FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
m AS (SELECT * FROM merchants WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
handoff AS (
    SELECT order_id,
           min(CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END) AS carrier
    FROM o GROUP BY order_id
),
items AS (
    SELECT l.seller_id, h.carrier,
           CASE WHEN regexp_full_match(l.shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(l.shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS lim
    FROM l LEFT JOIN handoff h ON h.order_id = l.order_id
),
per_seller AS (
    SELECT seller_id, count(*) AS lines,
           count(CASE WHEN carrier IS NOT NULL AND lim IS NOT NULL THEN 1 END) AS judged_lines,
           count(CASE WHEN carrier IS NOT NULL AND lim IS NOT NULL AND carrier > lim THEN 1 END) AS late_lines
    FROM items GROUP BY seller_id
)
SELECT p.seller_id, m.seller_state, p.lines, p.judged_lines, p.late_lines,
       CASE WHEN p.judged_lines > 0 THEN CAST(p.late_lines AS DOUBLE) / p.judged_lines END AS late_share
FROM per_seller p LEFT JOIN m ON m.seller_id = p.seller_id
