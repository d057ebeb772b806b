-- Current-state catalogue: each id's row on its latest load date, the first by column values (NULL last) on ties.
WITH dated AS (
    SELECT product_id, product_category_name,
           CAST(product_name_lenght AS INT) AS product_name_lenght, CAST(product_description_lenght AS INT) AS product_description_lenght,
           CAST(product_photos_qty AS INT) AS product_photos_qty, CAST(product_weight_g AS INT) AS product_weight_g,
           CAST(product_length_cm AS INT) AS product_length_cm, CAST(product_height_cm AS INT) AS product_height_cm,
           CAST(product_width_cm AS INT) AS product_width_cm,
           make_date(TRY_CAST("YEAR" AS INT), TRY_CAST("MONTH" AS INT), TRY_CAST("DAY" AS INT)) AS last_load_date
    FROM catalog_products
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY last_load_date DESC, product_category_name ASC NULLS LAST, product_name_lenght ASC NULLS LAST,
                 product_description_lenght ASC NULLS LAST, product_photos_qty ASC NULLS LAST, product_weight_g ASC NULLS LAST,
                 product_length_cm ASC NULLS LAST, product_height_cm ASC NULLS LAST, product_width_cm ASC NULLS LAST
    ) AS rn
    FROM dated WHERE last_load_date IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
