-- Service responses that yield no class rows, with the reason.
WITH r AS (
    SELECT request_id, requested_at, status_code, json_valid(body) AS is_json, TRY_CAST(body AS JSON[]) AS elements
    FROM activity_responses
),
c AS (
    SELECT request_id, requested_at, status_code,
           CASE WHEN status_code <> 200 THEN 'status'
                WHEN NOT is_json THEN 'not_json'
                WHEN elements IS NULL THEN 'not_array'
                WHEN coalesce(list_bool_or(list_transform(elements, lambda x: coalesce(json_type(x), 'NULL') <> 'OBJECT')), false) THEN 'not_array'
           END AS reason
    FROM r
)
SELECT * FROM c WHERE reason IS NOT NULL
