-- Title and slug of game-info responses, falling back to the name field and the id.
WITH r AS (
  SELECT response_id, request_key AS game_id, fetched_at,
         CASE WHEN json_type(body) = 'OBJECT' THEN json(body)
              WHEN json_type(body) = 'ARRAY' AND json_type(json_extract(body, '$[0]')) = 'OBJECT'
              THEN json_extract(body, '$[0]') END AS rec
  FROM landed_responses WHERE feed = 'info' AND http_status = 200 AND json_valid(body)),
k AS (SELECT *, nullif(json_extract_string(rec, '$.title'), '') AS t, nullif(json_extract_string(rec, '$.name'), '') AS n,
             nullif(json_extract_string(rec, '$.slug'), '') AS s
      FROM r WHERE rec IS NOT NULL AND len(json_keys(rec)) > 0)
SELECT response_id, game_id, coalesce(t, n, game_id) AS title, coalesce(s, game_id) AS slug,
       coalesce(t, n) IS NOT NULL AS title_found, fetched_at
FROM k
