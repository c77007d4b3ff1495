-- Games with an appid and a real title.
SELECT id, slug, title, appid, created_at FROM game_catalog
WHERE appid IS NOT NULL AND title IS NOT NULL AND length(title) > 0 AND title <> id
