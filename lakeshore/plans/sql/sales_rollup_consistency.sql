-- Per buyer state: the per-state total beside the state-by-category totals rolled up, latest load date.
WITH ref AS (
    SELECT max(make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT))) AS d FROM shop_orders
),
o AS (SELECT * FROM shop_orders WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
l AS (SELECT * FROM order_lines WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
p AS (SELECT * FROM catalog_products WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
b AS (SELECT * FROM buyers WHERE make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) = (SELECT d FROM ref)),
per_state AS (
    SELECT b.customer_state AS s, CAST(sum(TRY_CAST(trim(l.price) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS t
    FROM o LEFT JOIN l ON l.order_id = o.order_id LEFT JOIN b ON b.customer_id = o.customer_id
    WHERE o.order_status = 'delivered' GROUP BY 1
),
cons AS (
    SELECT b.customer_state AS s, p.product_category_name AS c,
           CAST(sum(TRY_CAST(trim(l.price) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS t
    FROM o LEFT JOIN l ON l.order_id = o.order_id LEFT JOIN p ON p.product_id = l.product_id
    LEFT JOIN b ON b.customer_id = o.customer_id
    WHERE o.order_status = 'delivered' GROUP BY 1, 2
),
rolled AS (SELECT s, CAST(sum(t) AS DECIMAL(18, 2)) AS t FROM cons GROUP BY s)
SELECT coalesce(per_state.s, rolled.s) AS sales_state, per_state.t AS per_state_total, rolled.t AS rolled_up_total,
       per_state.t IS NOT DISTINCT FROM rolled.t AS agrees
FROM per_state FULL JOIN rolled ON per_state.s IS NOT DISTINCT FROM rolled.s
