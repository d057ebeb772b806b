-- The latest version of every class id over all good responses, flattened.
WITH r AS (
    SELECT request_id, requested_at, status_code, body, json_valid(body) AS is_json, TRY_CAST(body AS JSON[]) AS elements
    FROM activity_responses
),
good AS (
    SELECT * FROM r
    WHERE status_code = 200 AND is_json AND elements IS NOT NULL
      AND NOT coalesce(list_bool_or(list_transform(elements, lambda x: coalesce(json_type(x), 'NULL') <> 'OBJECT')), false)
),
e AS (SELECT request_id, requested_at, unnest(elements) AS j FROM good),
flat AS (
    SELECT request_id, requested_at,
           json_extract_string(j, '$.id') AS id,
           json_extract_string(j, '$.descricao') AS descricao,
           json_extract_string(j, '$.observacoes') AS observacoes,
           json_extract_string(j, '$.grupo.id') AS grupo_id,
           json_extract_string(j, '$.grupo.descricao') AS grupo_descricao,
           json_extract_string(j, '$.grupo.observacoes') AS grupo_observacoes,
           json_extract_string(j, '$.grupo.divisao.id') AS divisao_id,
           json_extract_string(j, '$.grupo.divisao.descricao') AS divisao_descricao,
           json_extract_string(j, '$.grupo.divisao.observacoes') AS divisao_observacoes,
           json_extract_string(j, '$.grupo.divisao.secao.id') AS secao_id,
           json_extract_string(j, '$.grupo.divisao.secao.descricao') AS secao_descricao,
           json_extract_string(j, '$.grupo.divisao.secao.observacoes') AS secao_observacoes
    FROM e
)
, latest AS (
    SELECT id, max(requested_at) AS t FROM flat WHERE id IS NOT NULL GROUP BY id
),
candidates AS (
    SELECT f.* FROM flat f JOIN latest ON latest.id = f.id AND latest.t = f.requested_at
),
top_request AS (SELECT id, max(request_id) AS rq FROM candidates GROUP BY id),
ranked AS (
    SELECT c.*, row_number() OVER (
        PARTITION BY c.id
        ORDER BY c.descricao ASC NULLS LAST, c.observacoes ASC NULLS LAST, c.grupo_id ASC NULLS LAST,
                 c.grupo_descricao ASC NULLS LAST, c.grupo_observacoes ASC NULLS LAST, c.divisao_id ASC NULLS LAST,
                 c.divisao_descricao ASC NULLS LAST, c.divisao_observacoes ASC NULLS LAST, c.secao_id ASC NULLS LAST,
                 c.secao_descricao ASC NULLS LAST, c.secao_observacoes ASC NULLS LAST
    ) AS rn
    FROM candidates c JOIN top_request tr ON tr.id = c.id AND tr.rq = c.request_id
)
SELECT id, descricao, observacoes, grupo_id, grupo_descricao, grupo_observacoes, divisao_id, divisao_descricao,
       divisao_observacoes, secao_id, secao_descricao, secao_observacoes, requested_at AS last_seen
FROM ranked WHERE rn = 1
