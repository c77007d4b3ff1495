-- Kept search hits in payload order with the local appid.
WITH r AS (
  SELECT response_id, request_key AS query, body FROM landed_responses
  WHERE feed = 'search' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND length(trim(request_key)) >= 2),
h AS (SELECT response_id, query, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i, body FROM r),
e AS (SELECT response_id, query, i, json_extract(body, '$[' || i || ']') AS hit FROM h),
k AS (SELECT response_id, query, i,
             json_extract_string(hit, '$.id') AS game_id, json_extract_string(hit, '$.slug') AS slug,
             json_extract_string(hit, '$.title') AS title, json_extract_string(hit, '$.type') AS type
      FROM e WHERE json_type(hit) = 'OBJECT')
SELECT k.response_id, k.query,
       CAST(row_number() OVER (PARTITION BY k.response_id ORDER BY k.i) - 1 AS INTEGER) AS hit_pos,
       k.game_id, k.slug, k.title, coalesce(k.type, 'game') AS type, g.appid
FROM k LEFT JOIN game_catalog g ON g.id = k.game_id
WHERE k.game_id IS NOT NULL AND k.slug IS NOT NULL AND k.title IS NOT NULL
