-- Every class object of every good service response, flattened to twelve columns.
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
SELECT id, descricao, observacoes, grupo_id, grupo_descricao, grupo_observacoes, divisao_id, divisao_descricao,
       divisao_observacoes, secao_id, secao_descricao, secao_observacoes
FROM flat
