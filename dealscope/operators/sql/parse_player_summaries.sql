-- One profile row per player-summary response; defaults when there is no player.
WITH r AS (
  SELECT response_id, request_key AS steam_id, fetched_at,
         CASE WHEN http_status = 200 AND json_valid(body) THEN json_extract(body, '$.response.players[0]') END AS p
  FROM landed_responses WHERE feed = 'player_summary'),
q AS (SELECT *, p IS NOT NULL AND json_type(p) = 'OBJECT' AND len(json_keys(p)) > 0 AS has FROM r)
SELECT response_id, steam_id,
       CASE WHEN has AND json_extract(p, '$.personaname') IS NOT NULL THEN json_extract_string(p, '$.personaname')
            ELSE 'User ' || steam_id END AS display_name,
       CASE WHEN has AND json_extract(p, '$.avatarfull') IS NOT NULL THEN json_extract_string(p, '$.avatarfull')
            ELSE '' END AS avatar_url,
       CASE WHEN has AND json_extract(p, '$.profileurl') IS NOT NULL THEN json_extract_string(p, '$.profileurl')
            ELSE '' END AS profile_url,
       fetched_at
FROM q
