-- Found appid lookups whose game has id, slug and title as non-NULL strings.
SELECT response_id, coalesce(appid, TRY_CAST(request_key AS INTEGER)) AS appid,
       json_extract_string(body, '$.game.id') AS game_id,
       json_extract_string(body, '$.game.slug') AS slug,
       json_extract_string(body, '$.game.title') AS title, fetched_at
FROM landed_responses
WHERE feed = 'lookup' AND http_status = 200 AND json_valid(body)
  AND json_type(body) = 'OBJECT'
  AND json_extract(body, '$.found') = 'true'
  AND json_type(json_extract(body, '$.game')) = 'OBJECT'
  AND json_extract_string(body, '$.game.id') IS NOT NULL
  AND json_extract_string(body, '$.game.slug') IS NOT NULL
  AND json_extract_string(body, '$.game.title') IS NOT NULL
